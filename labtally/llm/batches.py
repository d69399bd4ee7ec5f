"""Helpers for operators that process Arrow batches with NumPy inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from labtally.llm.frames import null_to_empty
from labtally.shipping import ship_package

# Several copies of each batch are held off-heap, so stay well below Spark's 64 MiB default.
MAX_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there.

    Also limits Arrow batches to `MAX_BATCH_BYTES`, unless the session already sets a limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    ship_package(spark)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(column))


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about `max_bytes` to bound memory usage, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop)
        # Arrow would otherwise retain the freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])
