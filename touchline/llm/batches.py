"""Helpers for running Python functions over Arrow batches, with memory use independent of partition size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.filesystem import FileSystem
from touchline.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Number of rows converted to Python objects at a time, and the flush thresholds for output batches.
ROWS_PER_CHUNK = 512
BATCH_ROWS = 4096
BATCH_BYTES = 4 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow`, shipping this library first so executors do not need it installed."""
    _ship_library_to_executors(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow`, shipping this library first. The caller must bound the group size."""
    _ship_library_to_executors(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(transform, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `transform`, a generator that consumes and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: _to_batches(transform(_to_rows(batches)), arrow_schema),
        schema,
    )


def with_computed_columns(
    df: DataFrame, input_cols: list[str], compute: Callable[..., tuple], schema: str
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` on each row's `input_cols`.

    Existing columns with the same names are replaced. All other columns pass through unchanged.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    passthrough_schema = df.drop(*computed_schema.names).schema

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for computed in _to_batches(
                (compute(*row) for row in _to_rows([batch.select(input_cols)])),
                arrow_schema,
            ):
                passthrough = batch.slice(offset, computed.num_rows).select(
                    passthrough_schema.names
                )
                offset += computed.num_rows
                yield pa.record_batch(
                    passthrough.columns + computed.columns,
                    passthrough_schema.names + computed_schema.names,
                )

    return map_batches(
        df,
        append_columns,
        StructType(passthrough_schema.fields + computed_schema.fields),
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below `limit`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            columns = batch.slice(start, ROWS_PER_CHUNK).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    variable_width_indices = [
        index
        for index, dtype in enumerate(schema.types)
        if dtype in (pa.string(), pa.binary())
    ]
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        for index in variable_width_indices:
            buffer_size += len(row[index] or "")
        if len(buffer) == BATCH_ROWS or buffer_size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def _ship_library_to_executors(spark: SparkSession) -> None:
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    # If the library was submitted as an archive, the executors already have it.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        FileSystem(spark, path).write(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
