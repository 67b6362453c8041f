"""Tests comparing the generic operators with brute-force implementations on random data."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.rows import at, day
from tests.support import to_records, to_sorted_tuples
from touchline.operators import incremental, linear_system
from touchline.operators.components import connected_components
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import as_of_join, null_safe_join
from touchline.operators.linear_system import solve_neighbour_system
from touchline.operators.ranking import rank_within
from touchline.operators.similarity import find_pairs_within_one_edit
from touchline.operators.skew import find_hot_keys
from touchline.operators.timelines import Timeline
from touchline.session import create_small_df


@pytest.fixture
def events(spark):
    """Return skewed events: key `hot` has most of the rows, and half of them fall on one day."""
    choice = random.Random(1).choice
    times = [max(n - 150, 0) // 9 + n / 1000 for n in range(300)]
    rows = [
        (
            choice(["hot"] * 8 + ["a", "b", None]),
            time,
            choice("xy"),
            choice([0, 1, 5, None]),
        )
        for time in times
    ]
    return create_small_df(
        spark, rows, "key string, time double, kind string, value int"
    )


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def test_find_hot_keys_returns_keys_above_threshold(events, configure):
    assert find_hot_keys(events, ["key"]) is None
    configure("spark.touchline.hotKeyRows", 100)
    hot_keys = find_hot_keys(events, ["key"])
    assert to_sorted_tuples(
        events.filter(hot_keys.predicate).selectExpr("key", hot_keys.excess).distinct()
    ) == [("hot", 4)]


@pytest.mark.parametrize("hot_key_rows", [1000, 100, 3])
def test_timeline_aggregates_are_independent_of_hot_key_splits(
    events, configure, hot_key_rows
):
    configure("spark.touchline.hotKeyRows", hot_key_rows)
    timeline = Timeline("key", ("time",), day="time").sized_by(events)
    rows = timeline.trailing(events, 4, before="sum(value)", counted="count(*)")
    rows = timeline.running_sum(rows, ["kind"], so_far="value")
    rows = sorted(
        to_records(timeline.running_max(rows, highest="value")),
        key=lambda row: row["time"],
    )

    assert len(rows) == 300
    for index, row in enumerate(rows):
        history = [event for event in rows[: index + 1] if event["key"] == row["key"]]
        values = [event["value"] for event in history]
        assert (row["before"], row["counted"]) == (
            total(values[-5:-1]),
            len(values[-5:-1]),
        )
        assert row["so_far"] == total(
            event["value"] for event in history if event["kind"] == row["kind"]
        )
        assert row["highest"] == max(
            (value for value in values if value is not None), default=None
        )


def test_rank_within_matches_window_rank_with_and_without_hot_keys(events, configure):
    configure("spark.touchline.hotKeyRows", 100)
    order_columns = ["value", "kind"]
    expected = to_sorted_tuples(
        events.selectExpr(
            "*", "rank() OVER (PARTITION BY key ORDER BY value DESC, kind DESC)"
        )
    )
    assert (
        to_sorted_tuples(rank_within(events, ["key"], order_columns, "rank", None))
        == expected
    )
    assert (
        to_sorted_tuples(
            rank_within(
                events, ["key"], order_columns, "rank", find_hot_keys(events, ["key"])
            )
        )
        == expected
    )


def test_deduplicate_by_precedence_orders_nulls_last(spark):
    versions = [("a", 1, 9), ("a", 2, None), ("a", 2, 1), ("b", None, None)]
    df = create_small_df(spark, versions, "k string, t int, v int")
    assert to_sorted_tuples(deduplicate_by_precedence(df, ["k"], ["t", "v"])) == [
        ("a", 2, 1),
        ("b", None, None),
    ]


def test_null_safe_join_matches_null_keys(spark):
    df = create_small_df(spark, [(1, None), (2, "a"), (3, "b")], "id int, k string")
    lookup_df = create_small_df(spark, [(None, 7), ("a", 8)], "k string, v int")
    assert to_sorted_tuples(null_safe_join(df, lookup_df, ["k"])) == [
        (1, None, 7),
        (2, "a", 8),
        (3, "b", None),
    ]


def test_as_of_join_returns_latest_strictly_earlier_state(spark):
    history = [("a", day(1), 10), ("a", day(3), None), ("a", day(5), 50)]
    states_df = create_small_df(spark, history, "k string, d date, v int")
    query_rows = [("a", day(n)) for n in (1, 3, 3, 4, 9)] + [("b", day(9))]
    joined_df = as_of_join(
        create_small_df(spark, query_rows, "k string, d date"), states_df, "k", "d"
    )
    assert [value for _, _, value in to_sorted_tuples(joined_df)] == [
        None,
        10,
        10,
        None,
        50,
        None,
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"chain {n}" for n in random.Random(2).sample(range(1000), 60)]
    star = ["hub", *(f"leaf {n}" for n in range(30))]
    edges = [*zip(chain, chain[1:], strict=False), *(("hub", leaf) for leaf in star)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone"), ("x", None)]
    edges_df = create_small_df(spark, edges, "a string, b string")
    components: dict[str, set] = {}
    for node, component in to_sorted_tuples(connected_components(edges_df, "a", "b")):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [{"x", "y"}, set(star), set(chain)]
    assert all(component in nodes for component, nodes in components.items())


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


def test_finds_each_pair_within_one_edit_exactly_once(spark):
    texts = [
        "".join(letters)
        for size in range(4)
        for letters in product("aé\N{GOAL NET}", repeat=size)
    ]
    rows = [
        (group, text_id, text)
        for group in "gh"
        for text_id, text in enumerate([*texts, "aa"])
    ]
    pairs_df = find_pairs_within_one_edit(
        create_small_df(spark, rows, "g string, id int, text string"),
        ["g"],
        "id",
        "text",
    )
    assert to_sorted_tuples(
        pairs_df.selectExpr("g", "a.id AS a", "b.id AS b", "distance")
    ) == [
        (a[0], a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and edit_distance(a[2], b[2]) <= 1
    ]


def test_solver_matches_numpy_for_small_and_large_systems(spark):
    rng = np.random.default_rng(3)
    edges, expected = [], {}
    for group, size in {"small": 3, "large": 7, "also large": 5}.items():
        weights = np.triu(rng.integers(1, 9, (size, size)), 1)
        weights += weights.T
        loads = rng.integers(-500, 500, (size, size)) * (weights > 0)
        for a, b in np.argwhere(weights):
            edges.append((group, str(a), str(b), int(weights[a, b]), int(loads[a, b])))
        solution = np.linalg.solve(
            np.diag(2 + weights.sum(axis=1)) - weights, loads.sum(axis=1)
        )
        expected |= {(group, str(node)): value for node, value in enumerate(solution)}

    edges_df = create_small_df(
        spark, edges, "g string, node string, neighbour string, weight int, load int"
    )
    actual = {
        (group, node): value
        for group, node, value in to_sorted_tuples(
            solve_neighbour_system(edges_df, ["g"], 2)
        )
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_solver_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear_system, "PATIENCE", 2)
    edges = [("g", "a", "b", 1, float("nan")), ("g", "b", "a", 1, 0.0)]
    edges_df = create_small_df(
        spark, edges, "g string, node string, neighbour string, weight int, load double"
    )
    with pytest.raises(ArithmeticError, match="stuck"):
        solve_neighbour_system(edges_df, ["g"], 2)
    assert solve_neighbour_system(edges_df.limit(0), ["g"], 2).isEmpty()


def test_watermark_lags_latest_timestamp_and_is_exclusive(spark):
    df = create_small_df(
        spark, [(at(0),), (at(2),), (at(2.5),), (at(5),)], "stamp timestamp"
    )
    watermark = incremental.compute_watermark(df, "stamp", lookback_days=3)
    assert watermark == at(2)
    assert to_sorted_tuples(
        incremental.filter_after_watermark(df, "stamp", watermark)
    ) == [(at(2.5),), (at(5),)]
    assert (
        incremental.compute_watermark(df.limit(0), "stamp", 0)
        == incremental.INITIAL_WATERMARK
    )


def test_upsert_updates_inserts_and_evolves_schema(spark):
    target_df = create_small_df(
        spark, [(1, "kept"), (2, "old"), (3, "same")], "id int, v string"
    )
    source_rows = [(2, "new", 7), (3, "same", None), (4, "added", 8)]
    source_df = create_small_df(spark, source_rows, "id int, v string, extra int")
    assert to_sorted_tuples(
        incremental.upsert_by_key(target_df, source_df, ["id"])
    ) == [(1, "kept", None), *to_sorted_tuples(source_df)]

    metrics_df = incremental.compute_merge_metrics(
        target_df, source_df, ["id"], by=["v"]
    )
    assert to_sorted_tuples(metrics_df) == [
        ("added", 1, 1, 0, 0),
        ("new", 1, 0, 1, 1),
        ("same", 1, 0, 1, 0),
    ]
    with pytest.raises(incremental.SchemaConflictError, match="v is stored as string"):
        incremental.upsert_by_key(
            target_df, source_df.selectExpr("id", "extra AS v"), ["id"]
        )
