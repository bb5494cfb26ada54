"""Binary encodings of integer sequences, for shuffles where one row per value is too expensive.

Each packer takes the flattened values and the sequence offsets, and returns one binary cell per
sequence. The code is vectorized across cells, so many small cells are as fast as a few large ones.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    concat_ranges,
    to_struct_array,
)

ASCENDING = "struct<low binary, steps binary>"
SPARSE = "struct<filled binary, values binary>"

_LOW_BYTES = 3


def pack_fixed(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Pack the lowest ``width`` bytes of each value."""
    low_bytes = (
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    )
    return from_byte_buffer(low_bytes.flatten(), offsets * width)


def unpack_fixed(cells: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode fixed-width cells into flattened values and sequence offsets."""
    data, byte_offsets = to_byte_buffer(cells)
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<u8").ravel(), byte_offsets // width


def pack_varint(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode values as varints: seven data bits per byte, with the top bit marking continuation."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return from_byte_buffer(data, starts[offsets])


def unpack_varint(cells: pa.Array) -> np.ndarray:
    data, _ = to_byte_buffer(cells)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    # Looking back past the first value is safe: it wraps to the last byte, which ends a varint.
    pending = np.flatnonzero(data[ends - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[ends[pending] - lookback] > 127]
    return values


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ascending sequences, storing the low bytes as is and delta-encoding the high bytes."""
    high = (values >> 8 * _LOW_BYTES).astype(np.int64)
    deltas = np.diff(high, prepend=0)
    starts = offsets[offsets < len(values)]
    deltas[starts] = high[starts]
    return to_struct_array(
        low=pack_fixed(values, offsets, _LOW_BYTES), steps=pack_varint(deltas, offsets)
    )


def unpack_ascending(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded cells into flattened values and sequence offsets."""
    low, offsets = unpack_fixed(cells.field("low"), _LOW_BYTES)
    prefix_sums = sizes_to_offsets(unpack_varint(cells.field("steps")))
    high = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return (high.view(np.uint64) << 8 * _LOW_BYTES) | low, offsets


def pack_sparse(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack mostly zero sequences as a bitmap plus varints for the non-zero values."""
    nonzero_indices = np.flatnonzero(values)
    bit_positions, byte_offsets = _bitmap_offsets(offsets)
    bitmap = np.zeros(8 * byte_offsets[-1], bool)
    bitmap[bit_positions[nonzero_indices]] = True
    varints = pack_varint(
        values[nonzero_indices], np.searchsorted(nonzero_indices, offsets)
    )
    return to_struct_array(
        filled=from_byte_buffer(np.packbits(bitmap), byte_offsets), values=varints
    )


def unpack_sparse(cells: pa.Array, offsets: np.ndarray) -> np.ndarray:
    bitmap = np.unpackbits(to_byte_buffer(cells.field("filled"))[0]).view(bool)
    values = np.zeros(offsets[-1], np.int64)
    values[bitmap[_bitmap_offsets(offsets)[0]]] = unpack_varint(cells.field("values"))
    return values


def _bitmap_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's bit position and the cells' byte offsets. Cells are byte-aligned."""
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    return concat_ranges(8 * byte_offsets[:-1], sizes), byte_offsets
