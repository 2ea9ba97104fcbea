"""Process Arrow batches in bounded-size chunks, with zero-copy conversion between Arrow and NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.runtime.shipping import distribute_library

CHUNK_SIZE = 1 << 20


def make_chunked_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that processes its input in chunks.

    ``function`` receives about ``chunk_size`` bytes, or list elements, of its first argument per call.
    That argument must not contain nulls. A value larger than ``chunk_size`` is not split.
    """
    distribute_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in iter_chunk_slices(get_row_sizes(arguments[0]), chunk_size):
                yield function(*(argument[row_slice] for argument in arguments))

    udf = F.arrow_udf(process_batches, return_type)
    return lambda *columns: udf(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def get_row_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .to_numpy()
        .astype(np.int64)
    )


def iter_chunk_slices(row_sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``chunk_size``.

    An oversized row gets its own slice. Every row counts as having a size of at least 64.
    """
    offsets = lengths_to_offsets(np.maximum(row_sizes, 64))
    start = 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the strings' offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decoded(values: pa.Array) -> list[str]:
    """Decode UTF-8 byte strings. Malformed bytes become replacement characters."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
