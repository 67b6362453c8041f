"""Preview the result of ingesting and merging the landed loads without writing any table."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from touchline.models.derived import Models
from touchline.operators.incremental import (
    filter_after_watermark,
    upsert_by_key,
    compute_watermark,
)
from touchline.plans.raw_zone import preview_landed_loads
from touchline.settings import LOOKBACK_DAYS


class MergePreview:
    """A dry run of a merge. `before` and `after` are the models fully built from the old and new raw tables."""

    def __init__(
        self,
        existing_raw: DataFrame,
        landed: DataFrame,
        lookback_days: int = LOOKBACK_DAYS,
        with_details: bool = False,
    ):
        self._lookback = timedelta(days=lookback_days)
        self._with_details = with_details
        self.raw = preview_landed_loads(existing_raw, landed)
        self.before = Models(existing_raw, with_details)
        self.after = Models(self.raw, with_details)

    @cached_property
    def newest_load(self) -> datetime:
        """The fact table's maximum load time before the merge. The table always contains the latest version."""
        return compute_watermark(self.before.versions, "_loaded_at", lookback_days=0)

    @cached_property
    def source(self) -> DataFrame:
        """The fact rows that the merge would read as its source."""
        recent_df = filter_after_watermark(
            self.raw, "_loaded_at", self.newest_load - self._lookback
        )
        return Models(recent_df, self._with_details).fact

    @cached_property
    def merged(self) -> DataFrame:
        """The fact table after the merge."""
        return upsert_by_key(self.before.fact, self.source, ["match_key"])
