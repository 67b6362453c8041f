"""A partitioned Parquet table that supports upserts by key.

A change rewrites only the partitions that contain its keys. Their new contents are written once,
in their final layout, to a staging directory that is then marked ready, and are published by renaming
partition directories. The next writer to acquire the table lock publishes any change left in the
ready state, so changes are all-or-nothing. Readers that do not acquire the lock may see a partially
published change. Replaced partitions are retained under `<table>.work/retired`, unless the table is
in one of this application's scratch directories.

The table remains plain Parquet. Its declared schema is stored in the standard `_common_metadata` file,
which Spark prefers over the data files' schemas, so adding a column requires no rewrite.
"""

import io
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple, Self

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from touchline.filesystem import FileSystem
from touchline.functions.columns import aliased_columns
from touchline.operators.incremental import find_added_columns
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.sieve import split_by_bloom_filter, find_unmatched_keys
from touchline.scratch import remove_if_scratch
from touchline.session import get_int_conf, run_concurrently
from touchline.sources.lock import WriterLock
from touchline.storage import (
    SMALL_TABLE_BYTES,
    file_bytes,
    shuffle_cleanup,
    repartition_by_range,
    in_small_tasks,
    is_large,
    write_table,
)

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("_period", "_bucket")

# Target bytes per bucket, summed across all periods, when a table is created or compacted.
BUCKET_BYTES = 1024 * 1024 * 1024
MAX_BUCKETS = 4096

# Limit the number of buckets each task writes to, to avoid small files.
MAX_BUCKETS_PER_TASK = 8

# Keys are broadcast only if their measured size, including per-row overhead, is within this threshold.
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
KEY_OVERHEAD_BYTES = 64

_SCHEMA_PROPERTY = b"org.apache.spark.sql.parquet.row.metadata"
_BUCKETS_PROPERTY = b"touchline.buckets"

Partition = tuple[int, int]


@dataclass(frozen=True)
class TableLayout:
    """A table's upsert keys (`keys`), partitioning and sort order.

    A table is partitioned by the expression `period` and by a hash of the column `bucket_by`. Both
    are optional, and both must be constant across rows with the same keys. This bounds the number
    of partitions regardless of table size. Files are sorted by `sort_by`; unbucketed tables are also
    range-partitioned on it, unless `may_overlap` allows writes to skip that shuffle.
    `unique` declares that each key has a single row.
    """

    keys: tuple[str, ...]
    sort_by: tuple[str, ...]
    period: str = "0"
    bucket_by: str | None = None
    unique: bool = True
    may_overlap: bool = False


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and bucket count, fixed until the table is evolved or overwritten."""

    schema: StructType
    buckets: int

    def to_bytes(self) -> bytes:
        properties = {
            _SCHEMA_PROPERTY: self.schema.json(),
            _BUCKETS_PROPERTY: str(self.buckets),
        }
        buffer = io.BytesIO()
        with pq.ParquetWriter(
            buffer, to_arrow_schema(self.schema), store_schema=False
        ) as writer:
            writer.add_key_value_metadata(properties)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        properties = pq.read_metadata(io.BytesIO(data)).metadata
        schema = StructType.fromJson(json.loads(properties[_SCHEMA_PROPERTY]))
        return cls(schema, int(properties[_BUCKETS_PROPERTY]))


class MergeCounts(NamedTuple):
    """Merge metrics. A source row counts as updated if its key already existed, even if no value changed."""

    source_rows: int
    inserted: int
    updated: int


class _AffectedPartitions(NamedTuple):
    """The partitions that the requested keys (`listed`) map to, and their rows.

    `settled` holds rows known not to match any key. `possible` holds the candidate matches, which
    may include a few Bloom filter false positives unless `is_exact` is true.
    """

    partitions: set[Partition]
    listed: DataFrame
    possible: DataFrame
    settled: DataFrame
    is_exact: bool

    @property
    def held(self) -> DataFrame:
        """The existing rows that match a requested key."""
        matched_df = (
            self.possible
            if self.is_exact
            else null_safe_join(self.possible, self.listed, self.listed.columns, "semi")
        )
        return matched_df.drop(*PARTITION_COLUMNS)

    def compare(self, keys: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """Return the false-positive rows and the result of `find_unmatched_keys` on the candidates and `keys`.

        The unmatched keys are materialized at `path` and used to look up the false positives. This
        avoids shuffling the rows that are about to be replaced.
        """
        key_columns = self.listed.columns
        unmatched_keys = find_unmatched_keys(self.possible, keys, key_columns)
        if self.is_exact:
            return self.possible.limit(0), unmatched_keys
        write_table(unmatched_keys, path)
        unmatched_keys = unmatched_keys.sparkSession.read.schema(
            unmatched_keys.schema
        ).parquet(path)
        false_positive_keys = unmatched_keys.where("_listed = 0").select(*key_columns)
        candidates_df, _ = split_by_bloom_filter(
            self.possible, false_positive_keys, key_columns, false_positive_keys.count()
        )
        return (
            null_safe_join(candidates_df, false_positive_keys, key_columns, "semi"),
            unmatched_keys,
        )


class KeyedTable:
    """A keyed Parquet table at `path`. Locks and staged changes are stored in the sibling directory `work_path`."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.work_path = f"{self.path}.work"
        self.layout = layout
        self._files = FileSystem(spark, self.path)
        self._lock = WriterLock(spark, f"{self.work_path}/locks")

    def exists(self) -> bool:
        return self._files.exists(f"{self.path}/_common_metadata")

    def read(self) -> DataFrame:
        """Read the table with its declared schema. Call again after any write, as the result becomes stale."""
        return self._stored().drop(*PARTITION_COLUMNS)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, using partition pruning.

        `keys` is evaluated several times and must include the columns the layout derives partitions from.
        """
        return self._locate(keys).held

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the writer lock, first publishing any ready change left by an interrupted writer."""
        with self._lock:
            for name in self._files.children(f"{self.work_path}/staged"):
                change = f"{self.work_path}/staged/{name}"
                markers = self._files.children(change)
                if "READY" in markers and "PUBLISHED" not in markers:
                    log.warning("finishing an interrupted change of %s", self.path)
                    self._publish(change)
                    self._files.touch(f"{change}/PUBLISHED")
            yield

    def evolve(self, schema: StructType) -> list[str]:
        """Create the table if it does not exist, or add any missing columns and return their names.

        Added columns are null for existing rows. Columns are never dropped and their types never change.
        """
        with self.locked():
            if not self.exists():
                self.overwrite(self.spark.range(0).to(schema.toNullable()))
                return []
            definition = self._definition(self.path)
            added_fields = find_added_columns(definition.schema, schema)
            if added_fields:
                evolved_schema = StructType([*definition.schema, *added_fields])
                self._define(
                    self.path, TableDefinition(evolved_schema, definition.buckets)
                )
            for field in added_fields:
                log.warning("added column %s to %s", field.name, self.path)
            return [field.name for field in added_fields]

    def overwrite(self, rows: DataFrame, *, compact: bool = True) -> None:
        """Overwrite the data and schema, and recompute the bucket count. `rows` may be read from this table.

        With `compact=False`, a large table is written without repartitioning if the layout allows it.
        This avoids a shuffle, but each table partition gets one sorted file per task.
        """
        definition = TableDefinition(rows.schema.toNullable(), self._bucket_count(rows))
        output_df = self._placed(rows, definition.buckets)
        with self.locked():
            if not self.exists() and self._files.children(self.path):
                raise FileExistsError(
                    f"{self.path} holds files that are not this table's"
                )
            with self._staging(definition) as change:
                needs_shuffle = compact or self._needs_gathering(rows, definition)
                self._write_partitions(
                    output_df, f"{change}/rows", gather=needs_shuffle
                )
                self._mark_ready(change, replaced=self._partitions_in(self.path))

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing all existing rows with the same keys and leaving the rest unchanged.

        `rows` is evaluated once. New columns are added to the table schema.
        """
        with self.locked():
            if self.exists():
                self._upsert(rows, measure=lambda source_df, unmatched_keys: None)
            else:
                self.overwrite(rows, compact=not self.layout.bucket_by)

    def merge(self, rows: DataFrame) -> MergeCounts:
        """Upsert `rows` and return merge counts computed from the same materialized rows that are written."""

        def compute_counts(
            source_df: DataFrame, unmatched_keys: DataFrame
        ) -> MergeCounts:
            source_count = source_df.count()
            inserted_count = unmatched_keys.selectExpr(
                "coalesce(sum(_listed), 0)"
            ).first()[0]
            return MergeCounts(
                source_count, inserted_count, source_count - inserted_count
            )

        with self.locked(), shuffle_cleanup(self.spark):
            return self._upsert(rows, measure=compute_counts)

    def update(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching `keys` with the result of applying `transform` to them.

        `keys` has the same requirements as in `lookup`. `transform` must not return rows for other keys.
        """
        with self.locked():
            affected = self._locate(keys)
            if not affected.partitions:
                return
            definition = self._definition(self.path)
            updated_df = self._placed(transform(affected.held), definition.buckets)
            with self._staging(definition) as change:
                false_positives_df, _ = affected.compare(keys, f"{change}/keys")
                self._write_partitions(
                    false_positives_df.unionByName(updated_df),
                    f"{change}/rows",
                    affected.settled,
                )
                self._mark_ready(change, affected.partitions)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching `keys`, which has the same requirements as in `lookup`."""
        self.update(keys, lambda df: df.limit(0))

    def _upsert[T](
        self, rows: DataFrame, measure: Callable[[DataFrame, DataFrame], T]
    ) -> T:
        self.evolve(rows.schema)
        definition = self._definition(self.path)
        with self._staging(definition) as change:
            write_table(rows, f"{change}/incoming")
            source_df = self.spark.read.schema(definition.schema).parquet(
                f"{change}/incoming"
            )
            affected = self._locate(source_df)
            false_positives_df, unmatched_keys = affected.compare(
                source_df, f"{change}/keys"
            )
            upserts_df = self._placed(source_df, definition.buckets)
            shuffle_df, passthrough_df = (
                union_by_name(false_positives_df, upserts_df),
                affected.settled,
            )
            # Unbucketed tables have short periods, so a small batch would produce tiny files even in a large table.
            if not self._needs_gathering(
                shuffle_df if self.layout.bucket_by else upserts_df, definition
            ):
                shuffle_df, passthrough_df = false_positives_df, union_by_name(
                    passthrough_df, upserts_df
                )
            _, metrics = run_concurrently(
                self.spark,
                lambda: self._write_partitions(
                    shuffle_df, f"{change}/rows", passthrough_df
                ),
                lambda: measure(source_df, unmatched_keys),
            )
            self._mark_ready(change, affected.partitions)
        return metrics

    @contextmanager
    def _staging(self, definition: TableDefinition) -> Iterator[str]:
        """Yield a new staging directory, and publish it on exit if it was marked ready."""
        change = self._files.reserve(f"{self.work_path}/staged/")
        self._define(change, definition)
        try:
            yield change
        except BaseException:
            self._discard(change)
            raise
        if self._files.exists(f"{change}/READY"):
            self._publish(change)
        self._discard(change)

    def _discard(self, change: str) -> None:
        # Delete the marker first so that a partially deleted directory is never mistaken for a ready change.
        self._files.remove(f"{change}/READY")
        self._files.remove(change)

    def _mark_ready(self, change: str, replaced: set[Partition]) -> None:
        emptied_partitions = replaced - self._partitions_in(f"{change}/rows")
        self._lock.confirm()
        self._files.write(
            f"{change}/READY", json.dumps(sorted(emptied_partitions)).encode()
        )

    def _publish(self, change: str) -> None:
        """Move a ready change's remaining partitions into the table. This is idempotent."""
        if not self._files.exists(self.path):
            self._files.rename(f"{change}/rows", self.path)
        for partition in json.loads(self._files.read(f"{change}/READY")):
            self._retire(change, partition)
        for partition in sorted(self._partitions_in(f"{change}/rows")):
            self._retire(change, partition)
            self._files.rename(
                _folder(f"{change}/rows", partition), _folder(self.path, partition)
            )
        definition = self._definition(change)
        if not self.exists() or definition != self._definition(self.path):
            self._define(self.path, definition)
        remove_if_scratch(f"{self.work_path}/retired")

    def _retire(self, change: str, partition: Partition) -> None:
        self._lock.confirm()
        period, bucket = partition
        if self._files.exists(partition_path := _folder(self.path, partition)):
            self._files.rename(
                partition_path,
                f"{self.work_path}/retired/{change.rpartition('/')[2]}/{period}-{bucket}",
            )

    def _partitions_in(self, root: str) -> set[Partition]:
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
        paths = self._files.matching(_folder(escaped_root, ("*", "*")))
        return {
            tuple(int(name.partition("=")[2]) for name in path.split("/")[-2:])
            for path in paths
        }

    def _needs_gathering(self, rows: DataFrame, definition: TableDefinition) -> bool:
        """Return whether writing `rows` without a shuffle would violate the layout or produce small files."""
        can_skip_shuffle = (
            definition.buckets <= MAX_BUCKETS_PER_TASK
            if self.layout.bucket_by
            else self.layout.may_overlap
        )
        return not (can_skip_shuffle and is_large(rows, SMALL_TABLE_BYTES))

    def _write_partitions(
        self,
        placed: DataFrame,
        path: str,
        passthrough_df: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Write `placed` in the table's layout, along with `passthrough_df`, which may skip the shuffle."""
        requires_disjoint_ranges = not (
            self.layout.bucket_by or self.layout.may_overlap
        )
        if passthrough_df is not None and (
            requires_disjoint_ranges or not is_large(passthrough_df, SMALL_TABLE_BYTES)
        ):
            placed = union_by_name(passthrough_df, placed)
            passthrough_df = None
        if not gather:
            partitioned_df = placed
        elif self.layout.bucket_by:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            partitioned_df = placed.hint("rebalance", *PARTITION_COLUMNS)
        else:
            partitioned_df = repartition_by_range(placed, self.layout.sort_by)
        output_df = (
            partitioned_df
            if passthrough_df is None
            else union_by_name(passthrough_df, partitioned_df)
        )
        sorted_df = output_df.sortWithinPartitions(
            *PARTITION_COLUMNS, *self.layout.sort_by
        )
        with in_small_tasks(self.spark):
            write_table(sorted_df, path, PARTITION_COLUMNS)

    def _locate(self, keys: DataFrame) -> _AffectedPartitions:
        """Find candidate rows for `keys` with a broadcast join, or a Bloom filter if too large to broadcast."""
        keys_with_partitions = self._placed(keys, self._definition(self.path).buckets)
        lookup_keys = keys_with_partitions.select(*self.layout.keys, *PARTITION_COLUMNS)
        if not self.layout.unique:
            lookup_keys = lookup_keys.distinct()
        key_bytes_expr = " + ".join(
            f"octet_length(CAST({key} AS STRING))" for key in self.layout.keys
        )
        agg_exprs = aliased_columns(
            size=f"sum({KEY_OVERHEAD_BYTES} + coalesce({key_bytes_expr}, 0))",
            key_count="count(*)",
        )
        partition_stats = (
            lookup_keys.groupBy(*PARTITION_COLUMNS).agg(*agg_exprs).collect()
        )
        partitions = {(period, bucket) for period, bucket, *_ in partition_stats}
        existing_df, lookup_keys = self._stored(partitions), lookup_keys.drop(
            *PARTITION_COLUMNS
        )
        if is_exact := sum(row.size for row in partition_stats) <= BROADCAST_KEY_BYTES:
            candidates_df, unmatched_df = (
                null_safe_join(
                    existing_df, F.broadcast(lookup_keys), self.layout.keys, how
                )
                for how in ("semi", "anti")
            )
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df,
                lookup_keys,
                self.layout.keys,
                sum(row.key_count for row in partition_stats),
            )
        return _AffectedPartitions(
            partitions, lookup_keys, candidates_df, unmatched_df, is_exact
        )

    def _placed(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        bucket_column = self.layout.bucket_by
        bucket_expr = (
            f"pmod(xxhash64({bucket_column}), {num_buckets})" if bucket_column else "0"
        )
        return rows.select(
            "*",
            *aliased_columns(
                _period=f"CAST({self.layout.period} AS INT)",
                _bucket=f"CAST({bucket_expr} AS INT)",
            ),
        )

    def _stored(self, partitions: set[Partition] | None = None) -> DataFrame:
        partition_fields = (
            StructField(name, IntegerType()) for name in PARTITION_COLUMNS
        )
        df = self.spark.read.schema(
            StructType([*self._definition(self.path).schema, *partition_fields])
        ).parquet(self.path)
        return (
            df
            if partitions is None
            else df.where(_partition_predicate(sorted(partitions)))
        )

    def _definition(self, path: str) -> TableDefinition:
        return TableDefinition.from_bytes(self._files.read(f"{path}/_common_metadata"))

    def _define(self, path: str, definition: TableDefinition) -> None:
        self._files.write(f"{path}/_common_metadata", definition.to_bytes())

    def _bucket_count(self, rows: DataFrame) -> int:
        """Return a bucket count proportional to the size of the source files of `rows`."""
        num_buckets = ceil(
            file_bytes(rows) / get_int_conf(self.spark, "bucketBytes", BUCKET_BYTES)
        )
        return min(max(num_buckets, 1), MAX_BUCKETS)


def _folder(root: str, partition: Sequence) -> str:
    return f"{root}/_period={partition[0]}/_bucket={partition[1]}"


def _partition_predicate(partitions: Sequence[Partition]) -> str:
    partition_ids = ", ".join(
        f"{period * MAX_BUCKETS + bucket}L" for period, bucket in partitions
    )
    return (
        f"_period * {MAX_BUCKETS}L + _bucket IN ({partition_ids})"
        if partitions
        else "false"
    )
