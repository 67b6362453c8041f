"""Distributed running totals over a sort order that spans many partitions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.llm.batches import Batches, map_batches
from touchline.operators.joins import null_safe_join
from touchline.scratch import ScratchSpace


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str | Column],
    scratch: ScratchSpace,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of the integer column `value_col` for each `within` group.

    A window function would send each group to a single task. Range partitioning instead spreads a
    large group over many. Each task sums its own partition, and only one subtotal per partition and
    group goes through a window. The partitions are materialized in `scratch`, so task retries
    cannot change their boundaries.
    """

    def add_prefix_sums(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            values = batch[value_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                "before", pa.array(total + np.cumsum(values) - values)
            )
            total += int(values.sum())

    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    local_sums = map_batches(
        sorted_df,
        add_prefix_sums,
        StructType([*df.schema, StructField("before", LongType())]),
    )
    partitioned = scratch.keep(
        local_sums.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )

    group_cols = [*within, "_range"]
    subtotals = partitioned.groupBy(*group_cols).agg(
        F.sum(value_col).alias("own"), F.min_by("before", "_row").alias("foreign")
    )
    running_total = F.sum("own").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = subtotals.select(
        *group_cols, (running_total - F.col("own") - F.col("foreign")).alias("_shift")
    )
    # Without grouping columns there is only one offset per shuffle partition, so broadcast them.
    joined = null_safe_join(
        partitioned, offsets if within else F.broadcast(offsets), group_cols, "inner"
    )
    return joined.select(
        *df.columns, (F.col("before") + F.col("_shift")).alias("before")
    )
