"""Conversions between variable-length Arrow values and flat NumPy arrays.

``offsets`` always starts at 0 and has one more entry than there are values: value ``i`` is the run
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces, such as words. Each text is a run of ``codes`` that index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        """Dictionary-encode the pieces so that each distinct piece is processed only once."""
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices within ``SLICE_ROWS`` rows and ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into its bytes and offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_runs(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per run of elements or matrix rows."""
    flat = np.ascontiguousarray(flat)
    width = flat.itemsize * (flat.shape[1] if flat.ndim == 2 else 1)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * width),
        pa.py_buffer(flat.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into their values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def list_runs(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
