"""Table profiling. Sketches keep each summary at a fixed size regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.functions.casts import tolerant_double, tolerant_int
from touchline.functions.columns import literal, aliased_columns, is_in, record, unpivot
from touchline.operators.joins import union_by_name
from touchline.operators.sides import unpivot_mirrored
from touchline.schemas import (
    FEED_COLUMNS,
    GOAL_COLUMNS,
    ODDS_COLUMNS,
    SLICE_COLUMNS,
    STATISTIC_COLUMNS,
)

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

STRICT_COLUMNS = ("ft_home_goals", "ft_away_goals")
NUMERIC_PARSERS = {
    **dict.fromkeys(STRICT_COLUMNS + STATISTIC_COLUMNS, tolerant_int),
    **dict.fromkeys(ODDS_COLUMNS, tolerant_double),
}

MEASURE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count the values that staging would cast to null or fail on, per slice and numeric column."""
    cast_failure_exprs = ", ".join(
        f"if({column} IS NOT NULL AND {parse(column)} IS NULL, "
        f"array({record({'column_name': literal(column), 'value': column})}), array())"
        for column, parse in NUMERIC_PARSERS.items()
    )
    is_fatal = f"match_date IS NOT NULL AND {is_in('column_name', STRICT_COLUMNS)}"
    cast_failures_df = (
        raw_df.selectExpr(
            *SLICE_COLUMNS, "match_date", f"inline(concat({cast_failure_exprs}))"
        )
        .groupBy(*SLICE_COLUMNS, "column_name")
        .agg(
            *aliased_columns(
                unreadable_rows="count(*)",
                example="min(value)",
                fails_build=f"any({is_fatal})",
            )
        )
    )
    non_null_counts_df = (
        raw_df.groupBy(*SLICE_COLUMNS)
        .agg(
            *aliased_columns(
                **{column: f"count({column})" for column in NUMERIC_PARSERS}
            )
        )
        .selectExpr(
            *SLICE_COLUMNS,
            unpivot(
                {"column_name": literal(name), "filled_rows": name}
                for name in NUMERIC_PARSERS
            ),
        )
    )
    return non_null_counts_df.join(cast_failures_df, [*SLICE_COLUMNS, "column_name"])


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return null, blank and approximate distinct counts and maximum length, per season and feed column."""
    profile_exprs = (
        {
            "column_name": literal(column),
            "row_count": "count(*)",
            "null_rows": f"count(*) - count({column})",
            "blank_rows": f"count_if(trim({column}) = '')",
            "max_length": f"max(length({column}))",
            "distinct_values": f"hll_sketch_estimate({_hll_sketch_expr(column)})",
        }
        for column in FEED_COLUMNS.values()
    )
    summary_df = raw_df.groupBy("season").agg(
        *aliased_columns(profiles=f"array({', '.join(map(record, profile_exprs))})")
    )
    return summary_df.selectExpr("season", "inline(profiles)")


def estimate_cardinalities(versions_df: DataFrame) -> DataFrame:
    """Estimate distinct matches, teams and pairings per season and overall, without shuffling individual rows."""
    team_matches_df = unpivot_mirrored(
        versions_df,
        shared=("season", "match_date", "home_team", "away_team"),
        mirrored={
            "team": ("home_team", "away_team"),
            "opponent": ("away_team", "home_team"),
        },
    )
    sketch_exprs = {
        "matches": _hll_sketch_expr("match_date", "home_team", "away_team"),
        "teams": _hll_sketch_expr("team"),
        "pairings": _hll_sketch_expr("team", "opponent"),
    }
    seasons_df = team_matches_df.groupBy("season").agg(
        *aliased_columns(dated_rows="count(*) DIV 2", **sketch_exprs)
    )
    total_df = seasons_df.agg(
        *aliased_columns(
            dated_rows="sum(dated_rows)",
            **{name: f"hll_union_agg({name})" for name in sketch_exprs},
        )
    )
    rollup_df = union_by_name(
        seasons_df.selectExpr("'season' AS level", "*"),
        total_df.selectExpr("'total' AS level", "*"),
    )
    estimate_exprs = {name: f"hll_sketch_estimate({name})" for name in sketch_exprs}
    return rollup_df.select(
        "level", "season", "dated_rows", *aliased_columns(**estimate_exprs)
    ).fillna(0)


def compute_measure_quantiles(staged_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of goals, statistics and odds per season."""
    summary_exprs = (
        {
            "column_name": literal(column),
            "value_count": f"count({column})",
            "min_value": f"CAST(min({column}) AS DOUBLE)",
            "max_value": f"CAST(max({column}) AS DOUBLE)",
            "quantiles": approx_quantiles_expr(
                f"CAST({column} AS DOUBLE)", MEASURE_QUANTILES
            ),
        }
        for column in GOAL_COLUMNS + STATISTIC_COLUMNS + ODDS_COLUMNS
    )
    measures_df = (
        staged_df.groupBy("season")
        .agg(
            *aliased_columns(
                summaries=f"array({', '.join(map(record, summary_exprs))})"
            )
        )
        .selectExpr("season", "inline(summaries)")
        .filter("value_count > 0")
    )
    return expand_quantile_columns(measures_df, MEASURE_QUANTILES)


def reconcile_layer_row_counts(
    raw_df: DataFrame,
    staged_df: DataFrame,
    fact_df: DataFrame,
    team_matches_df: DataFrame,
) -> DataFrame:
    """Count each layer's rows per slice and in total, and flag whether the counts reconcile."""
    layers = (
        (
            raw_df,
            {"raw_rows": "count(*)", "undated_rows": "count_if(match_date IS NULL)"},
        ),
        (staged_df, {"stg_rows": "count(*)"}),
        (fact_df, {"fct_rows": "count(*)"}),
        (team_matches_df, {"team_match_rows": "count(*)"}),
    )
    sum_exprs = aliased_columns(
        **{
            name: f"coalesce(sum({name}), 0)"
            for _, count_exprs in layers
            for name in count_exprs
        }
    )
    layer_counts_df = union_by_name(
        *(
            df.groupBy(*SLICE_COLUMNS).agg(*aliased_columns(**count_exprs))
            for df, count_exprs in layers
        )
    )
    slice_counts_df = layer_counts_df.groupBy(*SLICE_COLUMNS).agg(*sum_exprs)
    rollup_df = union_by_name(
        slice_counts_df.selectExpr("'slice' AS level", "*"),
        slice_counts_df.agg(*sum_exprs).selectExpr("'total' AS level", "*"),
    )
    return rollup_df.select(
        "*",
        *aliased_columns(
            equals_staging="fct_rows = stg_rows",
            is_double="team_match_rows = 2 * fct_rows",
        ),
    )


def approx_quantiles_expr(value_expr: str, quantiles: Mapping[str, float]) -> str:
    """Build a SQL aggregate for approximate quantiles. Results are observed values, not interpolated."""
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())
    return (
        f"percentile_approx({value_expr}, array({probabilities}), {QUANTILE_ACCURACY})"
    )


def expand_quantile_columns(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Replace the `quantiles` array column with one column per quantile."""
    quantile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(quantiles)
    }
    return df.select("*", *aliased_columns(**quantile_exprs)).drop("quantiles")


def _hll_sketch_expr(first_column: str, *other_columns: str) -> str:
    # Hash the values first because a sketch accepts only one column and ignores empty strings.
    hash_expr = f"if({first_column} IS NULL, NULL, xxhash64({', '.join([first_column, *other_columns])}))"
    return f"hll_sketch_agg({hash_expr}, {SKETCH_PRECISION})"
