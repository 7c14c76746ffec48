"""Helpers for running this package's vectorized code in Spark tasks, on Arrow batches of bounded size."""

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.scratch import new_scratch_path
from viewledger.session import session_settings, filter_unset_settings
from viewledger.sources.folders import Folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array | pa.ChunkedArray]

# Small enough that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 17

_BATCH_BYTES = 8 << 20
# Smaller groups free too little memory to justify releasing it after each one.
_LARGE_GROUP_BYTES = 1 << 20

_PACKAGE = __name__.partition(".")[0]
_contexts_with_package = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in ``schema`` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _run_partition(batches, func, arrow_schema), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller is responsible for bounding the group size."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: _run_group(group, func, arrow_schema), schema
    )


def small_batch_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batch size, unless the session already sets a limit.

    Use it for actions that pass full texts to Python. Each batch is buffered off-heap by the JVM both when it is
    built and when it is sent, and again by the Python worker.
    """
    limit = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    return session_settings(spark, filter_unset_settings(spark, limit))


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch["text"])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data_buffer = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for compute-heavy stages that should not be coalesced by data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_partition(
    batches: Batches, func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> Batches:
    yield from (_as_batch(columns, schema) for columns in func(batches))
    _release_freed_memory()


def _run_group(
    group: pa.Table, func: Callable[[pa.Table], Columns], schema: pa.Schema
) -> pa.Table:
    result = pa.table(_as_batch(func(group), schema))
    if group.get_total_buffer_size() >= _LARGE_GROUP_BYTES:
        _release_freed_memory()
    return result


def _release_freed_memory() -> None:
    """Release unused memory held by the Arrow pool and the C allocator back to the OS.

    Spark reuses Python workers, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def as_array(column, dtype: pa.DataType) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    return pa.record_batch(
        [as_array(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so it does not need to be installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source.read_bytes())
    parent, _, name = new_scratch_path(spark, _PACKAGE).rpartition("/")
    sc.addPyFile(Folder(spark, parent).put(f"{name}.zip", buffer.getvalue()))
    _contexts_with_package.add(sc)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
