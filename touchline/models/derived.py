"""Model DataFrames derived directly from raw data, for reports that do not need the warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame

from touchline.models import staging
from touchline.models.dimensions import season_dimension, team_dimension
from touchline.models.facts import build_match_fact, build_team_match_fact
from touchline.models.form import TEAM_TIMELINE
from touchline.models.standings import league_standings
from touchline.operators.timelines import Timeline
from touchline.scratch import materialize
from touchline.storage import in_small_tasks


class Models:
    """Models derived from `raw`. Statistics, odds and referee are read only if `with_details` is set."""

    def __init__(self, raw: DataFrame, with_details: bool = False):
        self._raw = raw
        self._through = (
            staging.LAST_STAGED_COLUMN if with_details else staging.LAST_RESULT_COLUMN
        )

    @cached_property
    def versions(self) -> DataFrame:
        return staging.parse_match_versions(self._raw, self._through)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.with_match_key(staging.get_latest_versions(self.versions))

    @cached_property
    def teams(self) -> DataFrame:
        # All versions of a match have the same date and teams, so no deduplication is needed.
        return team_dimension(self.versions)

    @cached_property
    def seasons(self) -> DataFrame:
        return season_dimension(
            staging.stage_matches(self._raw, staging.LAST_SLICE_COLUMN)
        )

    @cached_property
    def fact(self) -> DataFrame:
        return build_match_fact(self.staged)

    @cached_property
    def team_matches(self) -> DataFrame:
        return build_team_match_fact(self.fact)

    @cached_property
    def standings(self) -> DataFrame:
        return league_standings(self.team_matches)


class MaterializedModels(Models):
    """Models with a materialized match fact, so multi-pass jobs read the raw data only once."""

    @cached_property
    def fact(self) -> DataFrame:
        with in_small_tasks(self._raw.sparkSession):
            return materialize(
                build_match_fact(
                    staging.stage_matches_for_write(self._raw, self._through)
                )
            )

    @cached_property
    def team_timeline(self) -> Timeline:
        return TEAM_TIMELINE.sized_by(self.team_matches)
