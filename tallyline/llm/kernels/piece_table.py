"""Pre-token caches backed by hash tables with vectorized batch lookups."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.kernels.arrays import (
    Pieces,
    binary_runs,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)
from tallyline.llm.kernels.words import HASH_MULTIPLIER

KEY_BYTES = 24
MAX_PIECE_BYTES = KEY_BYTES - 1
# Each entry takes about 55 bytes in every Python worker.
MAX_CACHED_PIECES = 1 << 21
CACHED_IDS_PER_PIECE = 6

EncodePieces = Callable[[list[bytes]], Sequence[Sequence[int]]]


class PieceTable:
    """An open-addressing hash table that maps short byte strings to positive integers.

    Keys are stored as their bytes and length rather than as a hash, so lookups are exact.
    """

    def __init__(self, capacity: int, value_type: type):
        self.room = capacity
        self._slot_bits = (capacity - 1).bit_length() + 1
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        # Entries are allocated from the highest index down. Entry 0 is reserved as the empty-slot sentinel.
        self._keys = np.zeros((capacity + 1, KEY_BYTES // 8), np.uint64)
        self._values = np.zeros(capacity + 1, value_type)

    def get(self, pieces: pa.Array) -> np.ndarray:
        """Return the value for each piece, or 0 if it is not in the table."""
        keys, _ = _pack_keys(pieces)
        matched_entries = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            matched_entries[pending] = entries = self._slots.take(slots, mode="wrap")
            diff_0, diff_1, diff_2 = (
                self._keys.take(entries, axis=0) ^ keys.take(pending, axis=0)
            ).T
            is_collision = (entries > 0) & ((diff_0 | diff_1 | diff_2) > 0)
            pending = pending[is_collision]
            slots = slots[is_collision] + 1
        return self._values.take(matched_entries)

    def add(self, pieces: pa.Array, values: np.ndarray) -> None:
        """Insert distinct pieces not yet in the table, skipping any that are too long or exceed its capacity."""
        keys, fits_key = _pack_keys(pieces)
        keys = keys[fits_key][: self.room]
        values = values[fits_key][: self.room]
        entries = self.room - np.arange(len(keys))
        slots = self._home_slots(keys)
        self._keys[entries], self._values[entries] = keys, values
        self.room -= len(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ word) * HASH_MULTIPLIER
        return (hashes >> (64 - self._slot_bits)).astype(np.int64)


class LengthCache:
    """Caches the token count of each pre-token to avoid re-encoding it. The cache is cleared when full."""

    def __init__(self, encode_pieces: EncodePieces, capacity: int = MAX_CACHED_PIECES):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._table = PieceTable(capacity, np.uint8)

    def lengths(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the token count of each of the given distinct pre-tokens."""
        if not self._table.room:
            self._table = PieceTable(self._capacity, np.uint8)
        lengths = self._table.get(distinct_pieces).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        pieces = distinct_pieces.take(misses)
        lengths[misses] = [len(ids) for ids in self._encode_pieces(_as_bytes(pieces))]
        self._table.add(pieces, lengths[misses])
        return lengths


class IdCache:
    """Caches the token ids of each pre-token to avoid re-encoding it. The cache is cleared when full."""

    def __init__(self, encode_pieces: EncodePieces, capacity: int = MAX_CACHED_PIECES):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._ids = np.zeros(capacity * CACHED_IDS_PER_PIECE, np.int32)
        self._clear()

    def encode(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        starts, lengths = np.divmod(self._table.get(pieces.distinct), KEY_BYTES)
        cached_ids = binary_runs(
            self._ids.take(expand_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )
        misses = np.flatnonzero(lengths == 0)
        new_ids = self._encode_and_store(pieces.distinct.take(misses))

        indices = np.arange(len(cached_ids), dtype=np.int32)
        indices[misses] = len(cached_ids) + np.arange(len(misses))
        packed, offsets = flatten_bytes(
            pa.concat_arrays([cached_ids, new_ids]).take(indices.take(pieces.codes))
        )
        return packed.view(np.int32), offsets[pieces.offsets] // 4

    def _encode_and_store(self, pieces: pa.Array) -> pa.Array:
        encoded = self._encode_pieces(_as_bytes(pieces))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = lengths_to_offsets(lengths)
        if self._table.room and self._used + len(ids) <= len(self._ids):
            self._ids[self._used : self._used + len(ids)] = ids
            self._table.add(pieces, (self._used + offsets[:-1]) * KEY_BYTES + lengths)
            self._used += len(ids)
        else:
            self._clear()
        return binary_runs(ids, offsets)

    def _clear(self) -> None:
        self._table, self._used = PieceTable(self._capacity, np.int64), 0


def _pack_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, length-suffixed keys as 64-bit words, and a mask of the pieces that fit untruncated."""
    data, offsets = flatten_bytes(pieces)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths <= MAX_PIECE_BYTES


def _as_bytes(pieces: pa.Array) -> list[bytes]:
    return pieces.to_numpy(zero_copy_only=False).tolist()
