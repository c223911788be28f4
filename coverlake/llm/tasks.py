"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about two slices, unless ``BATCH_SETTING`` is already set.

    Spark's default lets a batch of texts grow to 64 MB. Each running task holds several copies, in the Python worker
    and in the executor's off-heap buffers, where Spark can neither spill nor track them.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, 2 * SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose total size, excluding each slice's last row, is below the limit."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Estimate the size of each numeric list in bytes, assuming eight bytes per element."""
    return 8 * pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def iter_with_memory_release[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, releasing unused memory to the OS at the start and end because workers are reused."""
    _release_unused_memory()
    yield from batches
    _release_unused_memory()


def _release_unused_memory() -> None:
    # The system pool is the C heap, which NumPy and the tokenizer use too.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    func: Callable[..., pa.Array | list],
    columns: list[Column | str],
    return_type: pa.DataType,
    size_func: Callable[[pa.Array], np.ndarray] = byte_sizes,
) -> Column:
    """Apply ``func`` as an Arrow UDF on slices sized by the first column. It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for row_slice in slice_by_size(size_func(batch.field(0))):
                yield pa.array(func(*batch[row_slice].flatten()), return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(F.struct(*columns))


def map_texts(
    func: Callable[[pa.Array], pa.Array | list], column: str, return_type: pa.DataType
) -> Column:
    """Apply ``map_slices`` to a single text column, treating nulls as empty strings."""
    return map_slices(
        lambda texts: func(texts.fill_null("")),
        [F.col(column).cast("string")],
        return_type,
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
