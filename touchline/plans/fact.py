"""Incrementally update the match fact table.

A merge selects rows by load time rather than match date, so a correction to an old match is picked
up like any new result. It only upserts and never deletes: a removed, redated or renamed match keeps
its stale row until the next full refresh.
"""

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.filesystem import FileSystem
from touchline.functions.dates import utc_date, week_end
from touchline.models.facts import build_match_fact
from touchline.models.staging import stage_matches_for_write
from touchline.operators.incremental import filter_after_watermark, compute_watermark
from touchline.plans.raw_zone import RawZone
from touchline.plans.target import Target
from touchline.settings import LOOKBACK_DAYS
from touchline.sources.run_log import Invocation

log = logging.getLogger(__name__)

# Callback invoked with the stored fact table and the merge source just before the merge runs.
MergeObserver = Callable[[DataFrame, DataFrame], None]


class MergeResult(NamedTuple):
    """Metrics for a merge that upserted the matches loaded after `watermark`."""

    watermark: datetime
    source_rows: int
    inserted: int
    updated: int


def build_fact(
    target: Target,
    raw_df: DataFrame,
    invocation: Invocation | None = None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
    staged: DataFrame | None = None,
    before_merge: MergeObserver | None = None,
) -> MergeResult | None:
    """Merge recent loads from `raw_df` into the fact table and log the build.

    If the table does not exist or `full_refresh` is set, build it in full and return None.
    Callers that have already staged `raw_df` can pass the result as `staged`.
    """
    invocation = invocation or Invocation()
    merge_result = None
    with target.fact.locked():
        if full_refresh or not target.fact.exists():
            target.fact.overwrite(
                build_match_fact(
                    stage_matches_for_write(raw_df) if staged is None else staged
                ),
                compact=False,
            )
        else:
            watermark = _get_initial_max_load_time(target, invocation) - timedelta(
                days=lookback_days
            )
            source_df = build_match_fact(
                stage_recent(raw_df, watermark)
                if staged is None
                else filter_after_watermark(staged, "_loaded_at", watermark)
            )
            if before_merge:
                before_merge(target.fact.read(), source_df)
            merge_result = MergeResult(watermark, *target.fact.merge(source_df))
            log.info(
                "merged the loads after %s: %d matches, %d inserted, %d updated",
                *merge_result,
            )
        target.run_log.record("fct_match", target.fact.read(), invocation)
    return merge_result


def stage_recent(raw_df: DataFrame, watermark: datetime) -> DataFrame:
    """Stage the matches loaded after `watermark`.

    Deduplication keeps the latest load of each match, so filtering before staging gives the same
    rows as filtering after it, and only the recent loads are cast and shuffled.
    """
    return stage_matches_for_write(
        filter_after_watermark(raw_df, "_loaded_at", watermark)
    )


def catch_up(
    raw_zone: RawZone,
    target: Target,
    landed_df: DataFrame,
    run_id: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Process a backlog of landed loads one UTC week at a time, oldest first.

    A week is complete once it has a row in the run log. Rerunning with the same `run_id` skips
    completed weeks and retries the interrupted one from its original watermark.
    """
    week_end_expr = week_end(utc_date("_loaded_at"))
    week_end_dates = sorted(
        row[0] for row in landed_df.selectExpr(week_end_expr).distinct().collect()
    )
    batches = {
        f"{run_id}/{week_end_date}": week_end_date for week_end_date in week_end_dates
    }
    with raw_zone.matches.locked():
        completed_batches = target.run_log.finished(list(batches))
        for batch_id, week_end_date in batches.items():
            if batch_id in completed_batches:
                continue
            log.info("merging the loads of the week to %s", week_end_date)
            raw_zone.apply_landed(
                landed_df.filter(f"{week_end_expr} = DATE '{week_end_date}'")
            )
            build_fact(
                target,
                raw_zone.matches.read(),
                Invocation(batch_id),
                lookback_days=lookback_days,
            )


def _get_initial_max_load_time(target: Target, invocation: Invocation) -> datetime:
    """Return the fact table's maximum load time as of this invocation's first attempt.

    The value is checkpointed next to the table, so a retry selects the same rows even if the first
    attempt already modified the table.
    """
    invocation_hash = hashlib.sha256(invocation.id.encode()).hexdigest()
    checkpoint_path = f"{target.fact.work_path}/watermarks/{invocation_hash}"
    fs = FileSystem(target.spark, checkpoint_path)
    if not fs.exists(checkpoint_path):
        max_load_time = compute_watermark(
            target.fact.read(), "_loaded_at", lookback_days=0
        )
        fs.write(checkpoint_path, max_load_time.isoformat().encode())
    return datetime.fromisoformat(fs.read(checkpoint_path).decode())
