"""Build a target: the staging view, six marts, their data quality checks and the run log."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.filesystem import FileSystem
from touchline.functions.columns import parquet_table_ref
from touchline.functions.seasons import JULY_TO_JUNE, SeasonWindow
from touchline.models.dimensions import season_dimension, team_dimension
from touchline.models.form import team_form
from touchline.models.staging import stage_matches_for_write, stage_matches
from touchline.models.standings import league_standings
from touchline.plans.fact import MergeResult, MergeObserver, build_fact
from touchline.plans.target import Target
from touchline.quality.checks import WHOLE_TABLE, Check, run_checks
from touchline.quality.faults import quarantine_reasons_expr, split_quarantine
from touchline.quality.suite import build_mart_suite, build_staging_suite
from touchline.scratch import ScratchSpace
from touchline.session import create_small_df, submit
from touchline.settings import CURRENT_SEASON, LOOKBACK_DAYS, MIN_SEASON_MATCHES
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.parquet import ParquetTable
from touchline.sources.run_log import Invocation
from touchline.storage import shuffle_cleanup, repartition_by_range, is_large

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Models in dependency order, each mapped to the upstream models whose failure blocks it.
MODEL_DEPENDENCIES = {
    "raw_matches": (),
    "stg_matches": ("raw_matches",),
    "dim_team": ("stg_matches",),
    "dim_season": ("stg_matches",),
    "fct_match": ("stg_matches", "dim_team"),
    "fct_team_match": ("fct_match",),
    "fct_team_form": ("fct_team_match",),
    "league_table": ("fct_team_match",),
}

# Marts other than the two match fact tables. Each is fully refreshed from its single upstream model.
FULL_REFRESH_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_team": team_dimension,
    "dim_season": season_dimension,
    "fct_team_form": team_form,
    "league_table": league_standings,
}


@dataclass(frozen=True)
class Checks:
    """A build's check suite, the reference tables it reads, and the season date window."""

    suite: Sequence[Check] = ()
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    window: SeasonWindow = JULY_TO_JUNE

    @classmethod
    def standard(
        cls,
        divisions: DataFrame | None,
        official_standings: DataFrame | None,
        current_season: str = CURRENT_SEASON,
        min_season_matches: int = MIN_SEASON_MATCHES,
        window: SeasonWindow = JULY_TO_JUNE,
    ) -> Self:
        """Configure the 40 standard checks, omitting any whose reference table is None."""
        optional_tables = {
            "divisions": divisions,
            "official_standings": official_standings,
        }
        tables = {name: df for name, df in optional_tables.items() if df is not None}
        for name in optional_tables.keys() - tables.keys():
            log.warning("no %s were given, so the check against them is left out", name)
        suite = [
            *build_staging_suite(window),
            *build_mart_suite(current_season, min_season_matches),
        ]
        return cls(
            [check for check in suite if check.needs in (None, *tables)], tables, window
        )


@dataclass(frozen=True)
class BuildOptions:
    """Options for building a target.

    checks: data quality checks to run on each model after it is built.
    stop_on_failure: skip all downstream models when a check fails, instead of only reporting it.
    quarantine: quarantine staged matches that fail a row-level check.
    models: the models to build. Others are read from storage as they are.
    full_refresh, lookback_days, before_merge: see `build_fact`.
    """

    checks: Checks = Checks()
    stop_on_failure: bool = False
    quarantine: bool = False
    models: Sequence[str] = tuple(MODEL_DEPENDENCIES)
    full_refresh: bool = False
    lookback_days: int = LOOKBACK_DAYS
    before_merge: MergeObserver | None = None

    def __post_init__(self) -> None:
        if self.quarantine and "divisions" not in self.checks.tables:
            raise ValueError("quarantine needs the table of accepted divisions")


class CheckResult(NamedTuple):
    model: str
    column_name: str
    rule: str
    failures: int | None
    status: str


class ModelResult(NamedTuple):
    """The build result for one model. Counts are None if the model was skipped."""

    model: str
    status: str
    row_count: int | None = None
    checks_run: int | None = None
    checks_failed: int | None = None
    failures: int | None = None


@dataclass(frozen=True)
class BuildReport:
    models: list[ModelResult]
    checks: list[CheckResult]
    merge: MergeResult | None = None

    @property
    def outcome(self) -> str:
        return (
            PASSED if all(model.status == PASSED for model in self.models) else FAILED
        )

    def model_frame(self, spark: SparkSession) -> DataFrame:
        count_fields = (
            "row_count bigint, checks_run bigint, checks_failed bigint, failures bigint"
        )
        return create_small_df(
            spark, self.models, f"model string, status string, {count_fields}"
        )

    def check_frame(self, spark: SparkSession) -> DataFrame:
        schema = "model string, column_name string, rule string, failures bigint, status string"
        return create_small_df(spark, self.checks, schema)


def build_warehouse(
    target: Target,
    raw_table: KeyedTable | ParquetTable,
    options: BuildOptions = BuildOptions(),
    invocation: Invocation | None = None,
) -> BuildReport:
    """Update `target` from the raw table and return a report of every model and check.

    The match fact table is merged and the other marts are overwritten. A model that fails a check
    is not rolled back, so it can be inspected.
    """
    invocation = invocation or Invocation()
    with raw_table.locked(), target.locked(), shuffle_cleanup(
        target.spark
    ), ScratchSpace(target.spark, "build") as scratch:
        report = _BuildRunner(target, raw_table, options, invocation, scratch).run()
        if report.checks:
            audit_cols = {
                "invocation_id": F.lit(invocation.id),
                "logged_at": F.lit(invocation.at),
            }
            target.check_log.append(
                report.check_frame(target.spark).withColumns(audit_cols).coalesce(1)
            )
    log.info("build %s of target %s %s", invocation.id, target.name, report.outcome)
    return report


@dataclass
class _BuildRunner:
    """Runs one build. Each model starts once its dependencies are ready and is checked while later ones are written."""

    target: Target
    raw: KeyedTable | ParquetTable
    options: BuildOptions
    invocation: Invocation
    scratch: ScratchSpace
    written: dict[str, Future] = field(default_factory=dict)
    checked: dict[str, Future] = field(default_factory=dict)
    merge: MergeResult | None = None

    def run(self) -> BuildReport:
        spark = self.target.spark
        with ThreadPoolExecutor(max_workers=2 * len(MODEL_DEPENDENCIES)) as pool:
            for model in MODEL_DEPENDENCIES:
                if model in self.options.models:
                    self.written[model] = submit(
                        spark, pool, partial(self._write, model)
                    )
                    self.checked[model] = submit(
                        spark, pool, partial(self._check, model)
                    )
        results = [future.result() for future in self.checked.values()]
        return BuildReport(
            models=[model for model, _ in results],
            checks=[check for _, checks in results for check in checks],
            merge=self.merge,
        )

    def _table(self, name: str) -> DataFrame:
        if name in self.written:
            return self.written[name].result()
        if name in self.options.checks.tables:
            return self.options.checks.tables[name]
        if name == "stg_matches":
            return stage_matches(self.raw.read())
        return self.target.read(name)

    def _write(self, model: str) -> DataFrame | None:
        """Build one model and return the stored table, or None if an upstream failure blocks it."""
        if self.options.stop_on_failure:
            upstream_results = (
                self.checked[name].result()
                for name in MODEL_DEPENDENCIES[model]
                if name in self.checked
            )
            if any(result.status != PASSED for result, _ in upstream_results):
                return None
        if model == "raw_matches":
            return self.raw.read()
        if model == "stg_matches":
            return self._stage()
        if model == "fct_match":
            return self._merge_fact()
        if model == "fct_team_match":
            return self.target.store_team_matches(
                repartition_by_range(
                    self._table("fct_match"), ["match_date", "match_key"]
                )
            )
        (upstream_model,) = MODEL_DEPENDENCIES[model]
        return self.target.store(
            model, FULL_REFRESH_BUILDERS[model](self._table(upstream_model))
        )

    def _stage(self) -> DataFrame:
        # The staging view is not materialized and the build reads it many times, so use one snapshot.
        # With quarantine, the clean table already is a snapshot, so avoid writing a large table twice.
        raw_df = self.raw.read()
        staged_df = stage_matches_for_write(raw_df)
        if not (self.options.quarantine and is_large(raw_df)):
            staged_df = self.scratch.keep(staged_df)
        if not self.options.quarantine:
            self.target.publish_staging(self.raw.path)
            return staged_df
        divisions_table = self.target.accepted_divisions
        window = self.options.checks.window
        divisions_df = divisions_table.overwrite(
            self._table("divisions").select("div_code")
        )
        divisions_path = FileSystem(self.target.spark, divisions_table.path).qualified(
            divisions_table.path
        )
        is_accepted_division = (
            f"div_code IN (SELECT div_code FROM {parquet_table_ref(divisions_path)})"
        )
        self.target.publish_staging(
            self.raw.path,
            f"{is_accepted_division} AND size({quarantine_reasons_expr('true', window)}) = 0",
        )
        return self.target.store_quarantine(
            *split_quarantine(staged_df, divisions_df, window)
        )

    def _merge_fact(self) -> DataFrame:
        self.merge = build_fact(
            self.target,
            self.raw.read(),
            self.invocation,
            lookback_days=self.options.lookback_days,
            full_refresh=self.options.full_refresh,
            staged=(
                self._table("stg_matches") if "stg_matches" in self.written else None
            ),
            before_merge=self.options.before_merge,
        )
        return self.target.fact.read()

    def _check(self, model: str) -> tuple[ModelResult, list[CheckResult]]:
        suite = [check for check in self.options.checks.suite if check.model == model]
        model_df = self._table(model)
        if model_df is None:
            log.warning("skipped %s, because a model before it failed", model)
            skipped_checks = [
                CheckResult(model, check.column, check.rule, None, SKIPPED)
                for check in suite
            ]
            return ModelResult(model, SKIPPED), skipped_checks
        if not suite:
            return (
                ModelResult(
                    model,
                    PASSED,
                    model_df.count(),
                    checks_run=0,
                    checks_failed=0,
                    failures=0,
                ),
                [],
            )

        # Add a check with an always-true condition to get the row count from the same scan.
        count_row, *check_rows = run_checks(
            [Check(model, WHOLE_TABLE, "rows", "true"), *suite], self._table
        ).collect()
        check_results = [
            CheckResult(
                model,
                row.column_name,
                row.rule,
                row.failures,
                FAILED if row.failures else PASSED,
            )
            for row in check_rows
        ]
        failed_checks = [result for result in check_results if result.failures]
        for _, column, rule, failures, _ in failed_checks:
            log.warning(
                "check %s on %s.%s found %d failures", rule, model, column, failures
            )
        summary = ModelResult(
            model,
            status=FAILED if failed_checks else PASSED,
            row_count=count_row.failures,
            checks_run=len(check_results),
            checks_failed=len(failed_checks),
            failures=sum(result.failures for result in failed_checks),
        )
        return summary, check_results
