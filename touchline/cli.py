"""Command-line interface with one subcommand per job and exit codes for schedulers.

Exit codes: 0 for success, 1 for a failed load or check or a stale raw table, and 2 for an invalid request.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas, settings
from touchline.functions.seasons import JULY_TO_JUNE, SeasonWindow
from touchline.plans import catalog, load, maintenance
from touchline.plans.audit import audit_warehouse
from touchline.plans.build import (
    PASSED,
    BuildOptions,
    BuildReport,
    Checks,
    build_warehouse,
)
from touchline.plans.daily import run_daily
from touchline.plans.fact import catch_up
from touchline.plans.raw_zone import RawZone
from touchline.plans.target import Target
from touchline.quality.freshness import table_freshness
from touchline.quality.suite import build_mart_suite, build_staging_suite
from touchline.session import build_session
from touchline.sources.feed import read_season_folder
from touchline.sources.parquet import ParquetTable
from touchline.sources.run_log import Invocation
from touchline.sources.seeds import read_official_standings
from touchline.streaming.feed_load import FeedLoadStream
from touchline.streaming.form import FormStream
from touchline.streaming.match_upsert import MatchUpsertStream
from touchline.streaming.monitors import LoadGapStream, LoadVolumeStream
from touchline.streaming.standings import StandingsStream

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "models",
    "sources",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)
STREAMS = {
    "feed": FeedLoadStream,
    "matches": MatchUpsertStream,
    "standings": StandingsStream,
    "form": FormStream,
    "volume": LoadVolumeStream,
    "gaps": LoadGapStream,
}
MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Arguments, including the season, are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "quarantine", False) and not args.division_table:
        parser.error("--quarantine needs --division-table")
    if "divisions" in args and not (args.divisions or args.division_table):
        parser.error(
            "name the --divisions to load, or a --division-table to load all of its codes"
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return args.run(spark, args) or load.SUCCEEDED


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"touchline.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, args: Arguments) -> int:
    """Validate a season's CSV files and overwrite their slices of the raw table."""
    request, downloads = _prepare_request_and_downloads(spark, args)
    report = load.load_requests(
        _get_raw_zone(spark, args), request, downloads, window=args.window
    )
    _log_slices(report)
    return load.request_outcomes(request, report).first().exit_code


def _build(spark: SparkSession, args: Arguments) -> int:
    """Update a target's models from the raw table and run data quality checks."""
    raw = _get_raw_zone(spark, args).matches
    options = _build_options(spark, args)
    report = build_warehouse(
        _get_target(spark, args), raw, options, _create_invocation(args)
    )
    _show_build(spark, report)
    return load.SUCCEEDED if report.outcome == PASSED else load.FAILED


def _daily(spark: SparkSession, args: Arguments) -> int:
    """Load a season, check freshness and build the models. Pass a past --season to backfill."""
    report = run_daily(
        _get_raw_zone(spark, args),
        _get_target(spark, args),
        *_prepare_request_and_downloads(spark, args),
        as_of=args.as_of or datetime.now(UTC),
        season=args.season,
        current_season=args.current_season,
        window=args.window,
        options=_build_options(spark, args),
        invocation=_create_invocation(args),
    )
    _log_slices(report.slices)
    if report.build:
        _show_build(spark, report.build)
    return load.SUCCEEDED if report.succeeded else load.FAILED


def _freshness(spark: SparkSession, args: Arguments) -> int:
    """Report the age of the latest load."""
    freshness = table_freshness(
        _get_raw_zone(spark, args).matches.read(), args.as_of or datetime.now(UTC)
    ).first()
    print(f"{freshness.status}: the newest load is {freshness.age_seconds} seconds old")
    return load.FAILED if freshness.status == "error" else load.SUCCEEDED


def _check(spark: SparkSession, args: Arguments) -> int:
    """Audit the stored tables without rebuilding them, and show the details of each failed check."""
    raw = _get_raw_zone(spark, args).matches
    target = _get_target(spark, args)
    audit = audit_warehouse(target, raw, _create_checks(spark, args), args.only)
    _show(audit.failures)
    print(
        f"the audit {audit.outcome}; all its failures are in {target.audit_failures.path}"
    )
    return load.SUCCEEDED if audit.outcome == PASSED else load.FAILED


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the head-to-head and home-advantage tables, and register all tables in the catalog."""
    table_names = catalog.publish_warehouse(
        _get_raw_zone(spark, args), _get_target(spark, args)
    )
    _show(catalog.named_row_counts(spark, table_names))


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL against the stored tables using their catalog names, such as prod_marts.league_table."""
    catalog.register_names(_get_raw_zone(spark, args), _get_target(spark, args))
    _show(spark.sql(args.statement))


def _import_raw(spark: SparkSession, args: Arguments) -> None:
    """Import existing raw rows into the warehouse unchanged, overwriting the slices they cover."""
    df = ParquetTable(spark, args.rows, schemas.RAW_SCHEMA).read()
    _get_raw_zone(spark, args).matches.upsert(df)


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Merge a backlog of landed loads in weekly batches. Rerun with the same --run-id to resume."""
    backlog = ParquetTable(spark, args.rows, schemas.RAW_SCHEMA).read()
    run_id = _create_invocation(args).id
    log.info("the run id is %s", run_id)
    catch_up(
        _get_raw_zone(spark, args),
        _get_target(spark, args),
        backlog,
        run_id,
        args.lookback_days,
    )


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Delete the rows that were loaded under an invalid season code."""
    report = maintenance.purge_invalid_seasons(
        _get_raw_zone(spark, args), _get_target(spark, args)
    )
    _show(report.filter("purged"))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Fully rebuild the match fact table and report its drift from the raw table, counted by issue."""
    raw = _get_raw_zone(spark, args).matches
    with raw.locked():
        drift = maintenance.repair_fact(_get_target(spark, args), raw.read())
    _show(drift.groupBy("issue").count())


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact both fact tables, sorted by date, and rebucket the raw zone."""
    maintenance.rebucket_raw_zone(_get_raw_zone(spark, args))
    maintenance.compact_facts(_get_target(spark, args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on an input directory of Parquet files, resuming from its last checkpoint."""
    raw_zone = _get_raw_zone(spark, args)
    raw = raw_zone.matches
    stream_dir = f"{args.warehouse.rstrip('/')}/streams/{args.job}"
    extra_args = {
        "feed": [raw_zone],
        "matches": [_get_target(spark, args).fact],
        "gaps": [args.as_of],
    }
    job = STREAMS[args.job](spark, stream_dir, *extra_args.get(args.job, []))
    if raw.exists():
        with raw.locked():
            job.seed(raw.read())
    job.start(args.inbox, args.every).awaitTermination()
    _show(job.result())


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables or on a warehouse's raw table."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _get_raw_zone(spark: SparkSession, args: Arguments) -> RawZone:
    return RawZone(spark, args.warehouse)


def _get_target(spark: SparkSession, args: Arguments) -> Target:
    return Target(spark, args.warehouse, args.target)


def _create_invocation(args: Arguments) -> Invocation:
    return Invocation(args.run_id) if args.run_id else Invocation()


def _prepare_request_and_downloads(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    season = args.season or args.current_season
    now = datetime.now(UTC)
    request_id = int(now.timestamp() * 1000)
    if args.divisions:
        request = load.season_request(spark, season, args.divisions, request_id, now)
    else:
        request = load.default_request(
            _read_divisions(spark, args), season, request_id, now
        )
    return request, read_season_folder(spark, args.feed, season, request_id, now)


def _read_divisions(spark: SparkSession, args: Arguments) -> DataFrame | None:
    path = args.division_table
    return ParquetTable(spark, path, schemas.DIVISION_SCHEMA).read() if path else None


def _create_checks(spark: SparkSession, args: Arguments) -> Checks:
    seed_path = args.official_standings
    official_standings = (
        read_official_standings(spark, seed_path, args.official_slice)
        if seed_path
        else None
    )
    season_settings = (args.current_season, args.min_season_matches, args.window)
    return Checks.standard(
        _read_divisions(spark, args), official_standings, *season_settings
    )


def _build_options(spark: SparkSession, args: Arguments) -> BuildOptions:
    return BuildOptions(
        _create_checks(spark, args),
        stop_on_failure=not args.keep_going,
        quarantine=args.quarantine,
        full_refresh=args.full_refresh,
        lookback_days=args.lookback_days,
    )


def _log_slices(report: DataFrame) -> None:
    """Log one line per division, up to `MAX_DISPLAY_ROWS`, starting with those that were not loaded."""
    levels = {"loaded": logging.INFO, "missing": logging.WARNING}
    for row in report.orderBy(report.status == "loaded", "div_code").take(
        MAX_DISPLAY_ROWS
    ):
        level = levels.get(row.status, logging.ERROR)
        log.log(
            level,
            "%s/%s: %s, %d rows",
            row.season,
            row.div_code,
            row.status,
            row.rows_loaded,
        )


def _show_build(spark: SparkSession, report: BuildReport) -> None:
    _show(report.model_frame(spark))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _season(text: str) -> str:
    try:
        return load.validate_season(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _window(text: str) -> SeasonWindow:
    end_date = date.fromisoformat(f"2001-{text}")
    return SeasonWindow(closes=(end_date.month, end_date.day))


def _build_parser() -> argparse.ArgumentParser:
    boolean_flag = {"action": "store_true"}
    options = {
        "--warehouse": {"required": True, "help": "the warehouse's folder"},
        "--target": {
            "default": "prod",
            "help": "the environment to build (default: prod)",
        },
        "--feed": {
            "required": True,
            "help": "a folder of <season>/<division>.csv files",
        },
        "--season": {
            "type": _season,
            "help": "the season to load (default: the current one)",
        },
        "--divisions": {
            "nargs": "+",
            "help": "the division codes to load (default: all in --division-table)",
        },
        "--current-season": {"type": _season, "default": settings.CURRENT_SEASON},
        "--as-of": {"type": _moment, "help": "ISO time (default: now)"},
        "--rows": {
            "required": True,
            "help": "a Parquet table with the raw table's columns",
        },
        "--run-id": {"help": "names the run in the logs; give a retry the same one"},
        "--lookback-days": {"type": int, "default": settings.LOOKBACK_DAYS},
        "--full-refresh": {
            **boolean_flag,
            "help": "rebuild the match fact instead of merging into it",
        },
        "--keep-going": {
            **boolean_flag,
            "help": "report failures, but build what lies downstream of them",
        },
        "--quarantine": {
            **boolean_flag,
            "help": "set matches that break a row-level check aside",
        },
        "--division-table": {"help": "a Parquet table of the accepted division codes"},
        "--official-standings": {"help": "a CSV seed of published league tables"},
        "--official-slice": {
            "nargs": 2,
            "metavar": ("SEASON", "DIVISION"),
            "help": "the one league season of a seed that has no season and div_code columns",
        },
        "--only": {
            "choices": [
                check.name for check in (*build_staging_suite(), *build_mart_suite())
            ],
            "metavar": "CHECK",
            "help": "one check, such as fct_match.match_key.unique or league_table.balance",
        },
        "statement": {"help": "a Spark SQL statement"},
        "--min-season-matches": {"type": int, "default": settings.MIN_SEASON_MATCHES},
        "--season-closes": {
            "dest": "window",
            "type": _window,
            "default": JULY_TO_JUNE,
            "metavar": "MM-DD",
            "help": "a later last day, for a season that ran past June",
        },
        "job": {"choices": STREAMS},
        "--inbox": {
            "required": True,
            "help": "the folder in which the stream's files arrive",
        },
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    }
    load_flags = ["--feed", "--season", "--divisions"]
    merge_flags = ["--target", "--run-id", "--lookback-days"]
    build_flags = [*merge_flags, "--full-refresh", "--keep-going", "--quarantine"]
    season_flags = ["--current-season", "--season-closes"]
    check_flags = [
        *season_flags,
        "--division-table",
        "--official-standings",
        "--official-slice",
        "--min-season-matches",
    ]
    jobs: dict[str, tuple[Command, list[str]]] = {
        "load": (_load, [*load_flags, *season_flags, "--division-table"]),
        "build": (_build, [*build_flags, *check_flags]),
        "daily": (_daily, [*load_flags, "--as-of", *build_flags, *check_flags]),
        "freshness": (_freshness, ["--as-of"]),
        "check": (_check, ["--target", "--only", *check_flags]),
        "publish": (_publish, ["--target"]),
        "sql": (_sql, ["statement", "--target"]),
        "import": (_import_raw, ["--rows"]),
        "catch-up": (_catch_up, ["--rows", *merge_flags]),
        "purge": (_purge, ["--target"]),
        "repair": (_repair, ["--target"]),
        "compact": (_compact, ["--target"]),
        "stream": (_stream, ["job", "--target", "--inbox", "--every", "--as-of"]),
    }

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, flags) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in ("--warehouse", *flags):
            subparser.add_argument(flag, **options[flag])

    query_subparsers = subparsers.add_parser(
        "query", help=_query.__doc__
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(run=_query, query=query)
        subparser.add_argument(
            "--data", required=True, help="a folder of input tables, or a warehouse"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; without it, it is shown"
        )
    return parser
