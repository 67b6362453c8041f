"""Anomaly detection for loads that pass validation but deviate from their division's history.

Shifted columns, swapped home and away sides, another league's file and truncated files all have
valid dates. Each load is aggregated to the means of a few signals, which are compared with the
division's stored seasons, accounting for both sample size and normal season-to-season variation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.functions.casts import tolerant_double, tolerant_int
from touchline.functions.columns import literal, aliased_columns, record, is_between
from touchline.functions.results import result_of_score
from touchline.functions.seasons import is_valid_season
from touchline.models.staging import STAGED_COLUMNS
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.schemas import MATCH_KEY_COLUMNS, SLICE_COLUMNS, STATISTIC_COLUMNS
from touchline.scratch import ScratchSpace, materialize
from touchline.settings import CURRENT_SEASON, GOALS_RANGE, ODDS_RANGE
from touchline.sources.feed_audit import validate_loads

# A load is suspect if any signal is more than this many standard errors from its expected value.
ANOMALY_THRESHOLD = 5.0

# Larger counts are data entry errors. The range checks report them, and they would skew the means.
STATISTIC_RANGE = (0, 60)

# Load-level metrics have no sampling noise, so they are weighted as if observed in this many matches.
WHOLE_LOAD_WEIGHT = 1_000_000

_MISSING_STATISTICS = " + ".join(
    f"int({name} IS NULL)" for name in STATISTIC_COLUMNS if not name.startswith("ht_")
)


class Signal(NamedTuple):
    """A per-match SQL expression (`value`) and the drift in its mean always tolerated as noise (`slack`)."""

    value: str
    slack: float


def _rate_signal(condition: str) -> Signal:
    return Signal(f"CAST({condition} AS INT)", slack=0.03)


SIGNALS = {
    "goals": Signal("home_goals + away_goals", 0.1),
    "home_goal_edge": Signal("home_goals - away_goals", 0.05),
    "shots": Signal("home_shots + away_shots", 0.5),
    "home_shot_edge": Signal("home_shots - away_shots", 0.2),
    "shots_on_target": Signal("home_shots_on_target + away_shots_on_target", 0.25),
    "half_time_goals": Signal("ht_home_goals + ht_away_goals", 0.05),
    "reds": Signal("home_reds + away_reds", 0.05),
    "corners": Signal("home_corners + away_corners", 0.25),
    "fouls": Signal("home_fouls + away_fouls", 0.5),
    "yellows": Signal("home_yellows + away_yellows", 0.1),
    "odds_margin": Signal("1 / odds_home + 1 / odds_draw + 1 / odds_away", 0.01),
    "home_odds_edge": Signal("1 / odds_home - 1 / odds_away", 0.01),
    "favourite_goal_edge": Signal(
        "sign(odds_away - odds_home) * (home_goals - away_goals)", 0.05
    ),
    "draws": _rate_signal("ft_result = 'D'"),
    "result_contradicts_score": _rate_signal(
        f"ft_result != {result_of_score('home_goals', 'away_goals')}"
    ),
    "half_time_above_full_time": _rate_signal(
        "ht_home_goals > home_goals OR ht_away_goals > away_goals"
    ),
    "on_target_above_shots": _rate_signal(
        "home_shots_on_target > home_shots OR away_shots_on_target > away_shots"
    ),
    "partly_missing_statistics": _rate_signal(
        f"nullif({_MISSING_STATISTICS}, {len(STATISTIC_COLUMNS) - 2}) > 0"
    ),
    "foreign_division": _rate_signal("div_raw != div_code"),
    "unfamiliar_teams": _rate_signal("NOT is_familiar"),
    "changed_scores": _rate_signal("is_rescored"),
    "dropped_matches": _rate_signal("is_dropped"),
    "season_size": Signal("ln(season_matches)", 0.05),
    "team_count": Signal("ln(regular_teams)", 0.08),
    # Promotion can replace half of a small league. The fourth power tolerates that but rises steeply above it.
    "team_turnover": Signal("pow(newcomer_share, 4)", 0.1),
}

_LOAD_KEYS = [*SLICE_COLUMNS, "_loaded_at"]


def score_loads(
    raw_df: DataFrame,
    landed_df: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    current_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Return one row per landed load, with its most anomalous `signal` and that signal's `score`.

    `is_suspect` is true for a load that passes date validation but scores above `threshold`.
    """
    with ScratchSpace(raw_df.sparkSession, "suspect-loads") as scratch:
        summaries_df = materialize(
            _summarise_signals(
                _build_observations(raw_df, landed_df, current_season, scratch)
            )
        )
    history_df = summaries_df.filter("_loaded_at IS NULL")
    loads_df = summaries_df.filter("_loaded_at IS NOT NULL")
    division_stats_df = history_df.groupBy("div_code", "signal").agg(
        *aliased_columns(
            seasons="count(*)",
            seen="sum(matches)",
            # Use the median for load-level metrics, so that one partially loaded season cannot skew the baseline.
            usual=f"if(min(matches) >= {WHOLE_LOAD_WEIGHT}, median(mean), sum(matches * mean) / sum(matches))",
            # Between-season variance, net of sampling variance.
            drift="var_samp(mean) - avg(variance / matches)",
            scatter="sum(matches * variance) / sum(matches)",
        )
    )
    global_stats_df = division_stats_df.groupBy("signal").agg(
        *aliased_columns(
            overall="avg(usual)",
            between_divisions="var_pop(usual)",
            between_seasons="greatest(percentile_approx(drift, 0.75), 0)",
            between_matches="avg(scatter)",
        )
    )

    # A division with no history falls back to the cross-division baseline, with a wider tolerance.
    expected_mean = "coalesce(usual, overall)"
    match_variance = "greatest(between_matches, scatter, slack)"
    baseline_variance = f"coalesce(between_seasons / seasons + {match_variance} / seen, between_divisions)"
    standard_error = f"sqrt({match_variance} / matches + between_seasons + slack * slack + {baseline_variance})"
    joined_df = null_safe_join(
        null_safe_join(loads_df, division_stats_df, ["div_code", "signal"]),
        global_stats_df,
        ["signal"],
        "inner",
    )
    z_score = f"abs(mean - {expected_mean}) / {standard_error}"
    scored_df = joined_df.select(
        *_LOAD_KEYS,
        "signal",
        *aliased_columns(observed="mean", expected=expected_mean, score=z_score),
    )

    validation_df = validate_loads(landed_df).select(
        *_LOAD_KEYS, "row_count", "verdict"
    )
    is_suspect = f"verdict = 'accepted' AND coalesce(score > {threshold}, false)"
    report_df = validation_df.join(
        deduplicate_by_precedence(scored_df, _LOAD_KEYS, ["score", "signal"]),
        _LOAD_KEYS,
        "left",
    )
    return report_df.select("*", *aliased_columns(is_suspect=is_suspect))


def _build_observations(
    raw_df: DataFrame, landed_df: DataFrame, current_season: str, scratch: ScratchSpace
) -> DataFrame:
    """Union the matches of every load with those of every stored slice, marked by a null `_loaded_at`.

    Each load also gets one row representing the stored matches it omits, with their count as `weight`.
    Each load and stored slice gets one more row holding its aggregate metrics.
    """
    match_keys = [*SLICE_COLUMNS, *MATCH_KEY_COLUMNS]
    versions_df = _extract_measures(raw_df.filter(is_valid_season("season")))
    stored_df = scratch.keep(
        deduplicate_by_precedence(
            versions_df, match_keys, ["_loaded_at", *versions_df.columns]
        )
    )

    known_teams_df = scratch.keep(
        stored_df.groupBy("div_code", "home_team").agg(
            *aliased_columns(seasons="collect_set(season)")
        )
    )
    stored_scores_df = stored_df.selectExpr(
        *match_keys, "struct(home_goals, away_goals) AS stored_score"
    )
    stored_counts_df = stored_df.groupBy(*SLICE_COLUMNS).agg(
        *aliased_columns(stored_matches="count(*)")
    )
    loads_df = null_safe_join(
        _extract_measures(landed_df), stored_scores_df, match_keys
    )
    loads_df = null_safe_join(loads_df, known_teams_df, ["div_code", "home_team"])
    loads_df = scratch.keep(null_safe_join(loads_df, stored_counts_df, SLICE_COLUMNS))

    # Check for unknown teams only on reloads, because a new season introduces promoted teams.
    flagged_df = loads_df.select(
        "*",
        *aliased_columns(
            is_familiar="if(stored_matches IS NULL, NULL, seasons IS NOT NULL)",
            is_rescored="stored_score != struct(home_goals, away_goals)",
            is_dropped="if(stored_score IS NULL, NULL, false)",
            weight="1",
        ),
    )
    reloaded_count = f"count(DISTINCT {', '.join(MATCH_KEY_COLUMNS)}) FILTER (WHERE stored_score IS NOT NULL)"
    omitted_df = loads_df.groupBy(*_LOAD_KEYS).agg(
        *aliased_columns(
            weight=f"max(stored_matches) - {reloaded_count}", is_dropped="true"
        )
    )
    history_df = stored_df.drop("_loaded_at").select(
        "*",
        *aliased_columns(
            is_familiar="true", is_rescored="false", is_dropped="false", weight="1"
        ),
    )
    stored_slices_df = null_safe_join(
        stored_df.drop("_loaded_at"), known_teams_df, ["div_code", "home_team"]
    )
    return union_by_name(
        flagged_df,
        omitted_df,
        history_df,
        _compute_load_metrics(
            union_by_name(loads_df, stored_slices_df), current_season
        ),
    )


def _compute_load_metrics(matches_df: DataFrame, current_season: str) -> DataFrame:
    """Compute each load's match count, effective team count and share of matches hosted by new teams.

    A team is new if it appears in no other season of the division. The team count is entropy-based,
    so a few misspelt names have little effect. Both counts are null for the season still in progress.
    """
    is_new_team = "coalesce(array_size(array_remove(seasons, season)), 0) = 0"
    home_teams_df = matches_df.groupBy(*_LOAD_KEYS, "home_team").agg(
        *aliased_columns(hosted="count(*)", is_newcomer=f"bool_or({is_new_team})")
    )
    is_finished = f"season != {literal(current_season)}"
    return home_teams_df.groupBy(*_LOAD_KEYS).agg(
        *aliased_columns(
            newcomer_share="sum(if(is_newcomer, hosted, 0)) / sum(hosted)",
            season_matches=f"if({is_finished}, sum(hosted), NULL)",
            regular_teams=f"if({is_finished}, exp(ln(sum(hosted)) - sum(hosted * ln(hosted)) / sum(hosted)), NULL)",
            weight=str(WHOLE_LOAD_WEIGHT),
        )
    )


def _extract_measures(df: DataFrame) -> DataFrame:
    """Cast the measures used by the signals, dropping rows with no date and nulling out-of-range values."""

    def null_if_out_of_range(column: str, bounds: tuple[float, float]) -> str:
        return f"if({is_between(column, bounds)}, {column}, NULL)"

    measure_specs = {
        name: (tolerant_int(name), STATISTIC_RANGE) for name in STATISTIC_COLUMNS
    }
    for side in ("home", "away"):
        measure_specs[f"{side}_goals"] = (tolerant_int(f"ft_{side}_goals"), GOALS_RANGE)
    for outcome in ("home", "draw", "away"):
        measure_specs[f"odds_{outcome}"] = (
            tolerant_double(f"odds_{outcome}"),
            ODDS_RANGE,
        )

    passthrough_columns = (*_LOAD_KEYS, "div_raw", "ft_result")
    typed_df = df.filter("match_date IS NOT NULL").select(
        *passthrough_columns,
        *aliased_columns(
            **{column: STAGED_COLUMNS[column] for column in MATCH_KEY_COLUMNS}
        ),
        *aliased_columns(
            **{name: cast_expr for name, (cast_expr, _) in measure_specs.items()}
        ),
    )
    measure_exprs = {
        name: null_if_out_of_range(name, bounds)
        for name, (_, bounds) in measure_specs.items()
    }
    return typed_df.select(
        *passthrough_columns, *MATCH_KEY_COLUMNS, *aliased_columns(**measure_exprs)
    )


def _summarise_signals(observations_df: DataFrame) -> DataFrame:
    """Compute the weighted non-null match count, mean and variance per load and signal."""
    signal_exprs = {
        name: f"CAST({signal.value} AS DOUBLE)" for name, signal in SIGNALS.items()
    }
    signals_df = observations_df.select(
        *_LOAD_KEYS, "weight", *aliased_columns(**signal_exprs)
    )
    moments = (
        {
            "signal": literal(name),
            "slack": f"{signal.slack}D",
            "matches": f"sum(if({name} IS NULL, 0, weight))",
            "total": f"sum(weight * {name})",
            "squares": f"sum(weight * {name} * {name})",
        }
        for name, signal in SIGNALS.items()
    )
    return (
        signals_df.groupBy(*_LOAD_KEYS)
        .agg(*aliased_columns(moments=f"array({', '.join(map(record, moments))})"))
        .selectExpr(*_LOAD_KEYS, "inline(moments)")
        .filter("matches > 0")
        .select(
            "*",
            *aliased_columns(
                mean="total / matches",
                variance="squares / matches - pow(total / matches, 2)",
            ),
        )
    )
