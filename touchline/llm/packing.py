"""Best-fit bin packing of chunks into training sequences, in bulk-synchronous supersteps.

Each superstep range-sorts the pending chunks together with the gaps (free space) in the open
sequences, by descending size, and sweeps over them. Each chunk is assigned the smallest free gap
that fits it. When chunks compete for a gap, the first in sort order gets it and the others get the
next larger ones. The gaps are then updated, and unmatched chunks carry over to the next superstep.

The sweep works like bracket matching, but needs no stack. Counting a gap as +1 and a chunk as -1,
each chunk matches the preceding gap at the same level of the running total, so all tasks can sweep
in parallel. The number of supersteps depends on the spread of the lengths, not on the chunk count.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.running_totals import with_running_total
from touchline.llm.words import unique_column_name
from touchline.operators.joins import union_by_name
from touchline.scratch import ScratchSpace, materialize

# New sequences are opened only for chunks longer than 1 / OPENING_RANGE of the longest pending one.
# Shorter chunks are deferred, since they will probably fit into the gaps left by the longer ones.
OPENING_RANGE = 4


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack `chunks` into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    Every row, including duplicates, is placed once by its `length`, and each sequence is contiguous.
    Ties in length are broken by input order. Rows whose length is null or outside 1 to `capacity`
    get nulls. Other columns pass through, unless an added column of the same name replaces them.
    """
    key_col = unique_column_name(chunks, "piece_key")
    keyed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    is_short = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    with ScratchSpace(chunks.sparkSession, "packing") as scratch:
        pending = keyed.filter(is_short).select(
            *aliased_columns(id=key_col, size="bigint(length)")
        )
        placements, n_sequences = _place(pending, capacity, scratch)
        placements = materialize(placements.withColumnRenamed("id", key_col))

    is_full = F.col("length") == capacity
    full_cols = {
        "sequence_id": F.when(is_full, n_sequences + F.col(key_col)),
        "offset": F.when(is_full, F.lit(0).cast("long")),
    }
    return (
        keyed.filter(~is_short)
        .withColumns(full_cols)
        .unionByName(keyed.filter(is_short).join(placements, key_col))
        .drop(key_col)
    )


def _place(
    pending: DataFrame, capacity: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return placements (id, sequence_id, offset) for the chunks (id, size), and the number of sequences opened."""
    spark = pending.sparkSession
    gaps = pending.limit(0)
    placements = [gaps.select("id", *aliased_columns(sequence_id="id", offset="size"))]
    n_opened = 0
    chunk_counts, gap_counts = _count_by_size(pending, gaps, capacity)
    while chunk_counts.any():
        min_size, max_size = np.flatnonzero(chunk_counts)[[0, -1]].tolist()
        n_needed = _estimate_min_sequences(chunk_counts, gap_counts, max_size)
        gaps = union_by_name(
            gaps,
            spark.range(n_opened, n_opened + n_needed).withColumn(
                "size", F.lit(capacity)
            ),
        )
        n_opened += n_needed
        with ScratchSpace(spark, "sweep") as step_scratch:
            state = scratch.keep(
                _run_superstep(
                    pending,
                    gaps.filter(f"size >= {min_size}"),
                    max_size,
                    capacity,
                    step_scratch,
                )
            )

        placements.append(
            state.filter("role = 'placed'").select("id", "sequence_id", "offset")
        )
        pending, gaps = (
            state.filter(f"role = '{role}'").select("id", "size")
            for role in ("waiting", "gap")
        )
        chunk_counts, gap_counts = _count_by_size(pending, gaps, capacity)
    return union_by_name(*placements), n_opened


def _count_by_size(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of the chunk sizes and gap sizes, as an array of shape `(2, capacity + 1)`."""
    sizes = union_by_name(
        pending.select("size", F.lit(0).alias("row")),
        gaps.select("size", F.lit(1).alias("row")),
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for row, size, count in sizes.groupBy("row", "size").count().collect():
        counts[row, size] = count
    return counts


def _estimate_min_sequences(
    chunk_counts: np.ndarray, gap_counts: np.ndarray, max_size: int
) -> int:
    """Return a lower bound on the number of new sequences, large enough to fit all the longest chunks.

    Chunks of a given minimum size only fit gaps of at least that size. Any excess over those gaps,
    in tokens or in chunk count, needs new sequences (after Martello and Toth, 1990).
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(capacity + 1)
    n_needed = 0
    for min_size in range(max_size // OPENING_RANGE + 1, max_size + 1):
        excess_tokens = (chunk_counts[min_size:] - gap_counts[min_size:]) @ sizes[
            min_size:
        ]
        excess_chunks = chunk_counts[min_size:].sum() - gap_counts @ (sizes // min_size)
        n_needed = max(
            n_needed,
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // min_size)),
        )
    return int(n_needed)


def _run_superstep(
    pending: DataFrame,
    gaps: DataFrame,
    max_size: int,
    capacity: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match chunks to gaps. `role` marks each output row as a `placed` chunk, `waiting` chunk or remaining `gap`."""
    # Split a gap that fits several of the longest chunks into that many slots.
    slots = gaps.selectExpr(
        "id",
        "size AS gap",
        f"explode(sequence(1, greatest(size div {max_size}, 1))) AS slot",
    )
    first_slot_size = f"gap - greatest(gap div {max_size} - 1, 0) * {max_size}"
    events = union_by_name(
        slots.select(
            "id",
            "slot",
            "gap",
            *aliased_columns(
                size=f"if(slot = 1, {first_slot_size}, {max_size})", step="1"
            ),
        ),
        pending.select("id", "size", *aliased_columns(step="-1")),
    )
    order_by = [F.desc("size"), F.desc("step"), "id", "slot"]
    with_levels = with_running_total(events, "step", order_by, scratch).withColumn(
        "level", F.expr("before + least(step, 0)")
    )

    # Slots and chunks alternate within a level, which has at most one of each per size.
    level_window = Window.partitionBy("level").orderBy(*order_by)
    matched = with_levels.withColumns(
        {
            "guest": F.lead(F.struct("id", "size")).over(level_window),
            "unmatched": F.lag("id").over(level_window).isNull(),
        }
    ).filter("step = 1 OR unmatched")

    sequence_window = Window.partitionBy("step", "id")
    used_tokens = F.coalesce("guest.size", F.lit(0))
    with_offsets = matched.withColumns(
        {
            "offset": capacity
            - F.col("gap")
            + F.sum(used_tokens).over(sequence_window.orderBy("slot"))
            - used_tokens,
            "remaining": F.col("gap") - F.sum(used_tokens).over(sequence_window),
        }
    )
    exprs_by_role = {
        "placed": ("step = 1 AND guest IS NOT NULL", "guest.id", "guest.size"),
        "waiting": ("step = -1", "id", "size"),
        "gap": ("slot = 1 AND remaining > 0", "id", "remaining"),
    }
    structs_sql = ", ".join(
        f"if({condition}, struct('{role}' AS role, {id_expr} AS id, {size_expr} AS size), null)"
        for role, (condition, id_expr, size_expr) in exprs_by_role.items()
    )
    return with_offsets.selectExpr(
        "id AS sequence_id", "offset", f"inline(array({structs_sql}))"
    ).filter("role IS NOT NULL")
