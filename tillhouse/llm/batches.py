"""Apply vectorised functions to a text column in chunks of bounded size."""

from collections.abc import Callable, Collection, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Vectorised code needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 2 * 1024 * 1024

# The JVM and Python hold several copies of each Arrow batch, outside Spark-managed memory.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes`` in total. Longer texts get a slice each."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of non-null texts, giving one ``return_type`` value per row."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                yield function(texts[chunk])

    return apply_in_chunks(sanitise_text(text))


def get_lengths(values: Collection[Sized]) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64, len(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    binary_array = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Rebuild an array from the output of :func:`to_byte_buffer`. ``dtype`` defaults to binary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype or pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
