from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_records, to_sorted_tuples
from touchline.llm.mixing import count_document_words, mix_sources
from touchline.llm.queries import build_default_mix
from touchline.llm.running_totals import with_running_total
from touchline.scratch import ScratchSpace

SCHEMA = "doc_id long, text string, source string"
MAX_DOC_WORDS = 9


def corpus(pair_counts: dict[str | None, int]) -> list[tuple]:
    """Build the given number of document pairs per source, with ten words in total per pair."""
    pairs = [
        (source, n % 9) for source, count in pair_counts.items() for n in range(count)
    ]
    sizes = [(source, size) for source, n in pairs for size in (1 + n, 9 - n)]
    return [
        (doc_id, "word " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    rows = [("hot" if n % 5 else None, n, n % 7 - 3) for n in range(200)]
    with ScratchSpace(spark, "test") as scratch:
        df = documents(spark, rows, "key string, place long, amount long")
        totals = to_sorted_tuples(
            with_running_total(df, "amount", ["place"], scratch, within=["key"]),
            "place",
            "before",
        )
    assert totals == [
        (n, sum(amount for other_key, _, amount in rows[:n] if other_key == key))
        for key, n, _ in rows
    ]


def test_targets_are_capped_redistributed_and_met_in_every_prefix(spark):
    docs = documents(spark, corpus({"B": 10, "a": 60, "é": 20, None: 10}), SCHEMA)
    mix = build_default_mix(docs)
    # Weights 5, 2, 1, 5 split 1500 words. B and null are capped at 200 each; a and é split the remaining 1100.
    targets = {"B": 200, "a": 2200 / 3, "é": 1100 / 3, None: 200}
    assert dict(to_sorted_tuples(mix.sources, "source", "target")) == pytest.approx(
        targets
    )

    schedule = to_sorted_tuples(mix.schedule, "position", "size", "source")
    *starts, total = accumulate((size for _, size, _ in schedule), initial=0)
    assert [
        position for position, _, _ in schedule
    ] == starts and 1500 - MAX_DOC_WORDS < total <= 1500
    sampled_words = Counter()
    for position, size, source in schedule:
        sampled_words[source] += size
        progress = (position + size) / 1500
        assert all(
            abs(sampled_words[name] - target * progress) <= 2 * MAX_DOC_WORDS
            for name, target in targets.items()
        )
    assert all(
        abs(sampled_words[name] - target) <= MAX_DOC_WORDS
        for name, target in targets.items()
    )

    report = to_sorted_tuples(mix.report(), "doc_id", "size", "taken")
    assert (
        all(n_words in (0, size, 2 * size) for _, size, n_words in report)
        and len(report) == 200
    )
    expected_ids = [
        (doc_id,) for doc_id, size, n_words in report for _ in range(n_words // size)
    ]
    assert to_sorted_tuples(mix.apply(docs), "doc_id") == expected_ids
    interleaved = mix.interleave(docs.withColumn("position", F.lit("mine"))).collect()
    assert [(row.position, row.doc_id) for row in interleaved] == to_sorted_tuples(
        mix.schedule, "position", "doc_id"
    )
    assert (
        to_sorted_tuples(
            build_default_mix(docs.repartition(5)).report(), "doc_id", "size", "taken"
        )
        == report
    )


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        *[(3, "x y z", "a")] * 2,
        (4, "x " * 50_000, "b"),
    ]
    docs = documents(spark, rows, SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("size", "key", "row", "count")}
    )
    weights = documents(
        spark,
        [("a", 1.0), ("b", None), ("absent", 3.0)],
        "source string, weight double",
    )
    mix = mix_sources(count_document_words(docs), weights, budget_share=1.0)
    assert to_sorted_tuples(mix.report(), "doc_id", "taken") == [
        (None, 4),
        (1, 0),
        (2, 0),
        (3, 6),
        (3, 6),
        (4, 0),
    ]
    mixed = to_records(mix.apply(docs))
    assert (
        Counter(row["doc_id"] for row in mixed) == {None: 2, 3: 4}
        and list(mixed[0]) == docs.columns
    )


def test_empty_table_returns_empty_mix(spark):
    assert build_default_mix(documents(spark, [], SCHEMA)).report().isEmpty()
