"""Trailing and running aggregates along each key's history, for histories of any length.

A window sends a whole key to one task. That is the cheapest plan for ordinary keys, and they keep
it. A hot key's history is cut into consecutive segments that are windowed independently; what a
segment must know about the earlier ones is worked out from one summary row per segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import with_packed_keys
from touchline.operators.dedupe import desc_sort_exprs, top_n_per_key
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.scratch import materialize

MAX_SEGMENTS_PER_DAY = 1024

# How the aggregate of earlier segments joins that of the current one. Either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Timeline:
    """The rows of each `key`, in ascending `order`, which must be unique within a key.

    `day` is a numeric expression that counts days and never decreases along that order. Its
    fractional part lets a single crowded day be cut as well.
    """

    key: str
    order: tuple[str, ...]
    day: str
    hot: HotKeys | None = None

    def sized_by(self, rows: DataFrame) -> Self:
        """This timeline, set up to cut the keys that are hot in `rows`. Runs one count."""
        return replace(self, hot=find_hot_keys(rows, [self.key]))

    def apply(
        self, rows: DataFrame, steps: Callable[[Self, DataFrame], DataFrame]
    ) -> DataFrame:
        """The result of `steps(timeline, rows)`, where each step looks at the rows of one key only.

        Ordinary and hot keys take the steps separately, so the former are shuffled just once, with
        their keys packed, however many steps there are. `rows` should be stored.
        """
        ordinary = rows.filter(f"NOT {self.hot.predicate}") if self.hot else rows
        result = with_packed_keys(
            ordinary, lambda packed: steps(replace(self, hot=None), packed)
        )
        return (
            union_by_name(result, steps(self, rows.filter(self.hot.predicate)))
            if self.hot
            else result
        )

    def trailing(
        self,
        rows: DataFrame,
        length: int,
        *,
        include_current: bool = False,
        **aggregates: str,
    ) -> DataFrame:
        """Add `aggregates` over the last `length` rows before, or up to, each row."""
        frame = (
            f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"
            if include_current
            else f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
        )
        window = self._window((), frame)
        columns = aliased_columns(
            **{name: f"{call} OVER ({window})" for name, call in aggregates.items()}
        )
        if not self.hot:
            return rows.select("*", *columns)
        segmented = self._segmented(rows)
        padded = union_by_name(segmented, self._lead_in(segmented, length))
        return (
            padded.select("*", *columns)
            .filter("_lead_in IS NULL")
            .drop("_segment", "_lead_in")
        )

    def running_sum(
        self, rows: DataFrame, within: Sequence[str] = (), **values: str
    ) -> DataFrame:
        """Add the sums of `values` up to and including each row, separately for each `within`."""
        return self._running(rows, "sum", within, values)

    def running_max(self, rows: DataFrame, **values: str) -> DataFrame:
        """Add the greatest of `values` up to and including each row."""
        return self._running(rows, "max", (), values)

    def _running(
        self,
        rows: DataFrame,
        function: str,
        within: Sequence[str],
        values: dict[str, str],
    ) -> DataFrame:
        calls = {name: f"{function}({value})" for name, value in values.items()}
        window = self._window(within, "ROWS UNBOUNDED PRECEDING")
        local = {name: f"{call} OVER ({window})" for name, call in calls.items()}
        if not self.hot:
            return rows.select("*", *aliased_columns(**local))

        segmented = self._segmented(rows)
        scope = [self.key, *within]
        earlier = (
            f"PARTITION BY {', '.join(scope)} ORDER BY _segment "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        carried = {
            f"_carried_{name}": f"{function}({name}) OVER ({earlier})"
            for name in values
        }
        # Stored, the carries have a known size and can be broadcast, sparing the rows a shuffle.
        carries = materialize(
            segmented.filter(self.hot.predicate)
            .groupBy(*scope, "_segment")
            .agg(*aliased_columns(**calls))
            .select(*scope, "_segment", *aliased_columns(**carried))
        )
        totals = {
            name: _COMBINE_TEMPLATES[function].format(name, f"_carried_{name}")
            for name in values
        }
        joined = null_safe_join(
            segmented.select("*", *aliased_columns(**local)),
            carries,
            [*scope, "_segment"],
        )
        return joined.select(*rows.columns, *aliased_columns(**totals))

    def _window(self, within: Sequence[str], frame: str) -> str:
        partition = [self.key, *(["_segment"] if self.hot else []), *within]
        return f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join(self.order)} {frame}"

    def _segmented(self, rows: DataFrame) -> DataFrame:
        per_day = f"least({self.hot.excess}, {MAX_SEGMENTS_PER_DAY})"
        segment = f"if({self.hot.predicate}, floor(({self.day}) * {per_day}), 0)"
        return rows.selectExpr("*", f"{segment} AS _segment")

    def _lead_in(self, segmented: DataFrame, length: int) -> DataFrame:
        """For each segment of a hot key, marked copies of the `length` rows just before it."""
        segment = [self.key, "_segment"]
        others = [
            name for name in segmented.columns if name not in (*segment, *self.order)
        ]
        row = f"struct({', '.join([*self.order, *others])})"
        hot_rows = segmented.filter(self.hot.predicate)
        tails = (
            top_n_per_key(
                hot_rows, segment, desc_sort_exprs(self.order), length, "_place"
            )
            .groupBy(*segment)
            .agg(*aliased_columns(tail=f"sort_array(collect_list({row}), false)"))
        )
        # No segment is empty, so `length` segments back is always far enough.
        earlier = (
            f"PARTITION BY {self.key} ORDER BY _segment DESC "
            f"ROWS BETWEEN 1 FOLLOWING AND {length} FOLLOWING"
        )
        before = f"slice(flatten(collect_list(tail) OVER ({earlier})), 1, {length})"
        return tails.select(*segment, *aliased_columns(before=before)).selectExpr(
            *segment, "true AS _lead_in", "inline(before)"
        )
