"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions of the next id are mixed into one distribution, which drives arithmetic coding:

- order 0: the frequency of each id in the block so far;
- order 1: the id that last followed the previous id;
- order 2: the id that last followed the previous two ids.

Each order is weighted by its hit count in the same mixer context. The model is reset for every block, so blocks
decode independently. Within a block, the ids are split into *lanes* that are coded in lockstep, one per element of
a NumPy array. Each lane has its own range, and all lanes update a shared model. Only integer arithmetic is used,
so the output is byte-identical on every machine.

Block layout (little-endian, except for the codes)::

    4 bytes   CRC-32 of the rest of the block
    4 bytes   MAGIC
    12 bytes  number of ids, length of the tables in bytes, CRC-32 of the ids
    tables    deflated 32-bit integers: the word count of each lane, then the block's distinct ids, delta-encoded
    codes     for each lane, one big-endian integer of that many 32-bit words, with implicit trailing zeros
"""

import math
import struct
import zlib

import numpy as np
import pandas as pd

from tallyline.llm.kernels.arrays import lengths_to_offsets

MAGIC = b"TRC1"
HEADER = struct.Struct("<4sIII")
ID_TYPE = np.dtype("<u4")
SYMBOL_BITS = 19
BLOCK_IDS = 1 << SYMBOL_BITS
IDS_PER_LANE = 256

MAX_RANGE = 2**63 - 1
# A range that falls below this is renormalized by shifting it left by one word.
MIN_RANGE = 2**31
WORD_BITS = 32
PROBABILITY_BITS = 28
ORDER_2_SLOTS = 1 << 16
ORDER_2_HASH_MULTIPLIER = 40503
# Mixer context bits: order-2 hits on the last three ids, whether its context is known, and whether order 1 agrees.
MIXER_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, corrupted or in an unsupported format."""


class _ContextMixer:
    """The probability model for one block. A symbol is the index of an id among the block's distinct ids.

    Probability intervals are laid out in symbol order. Each symbol gets one unit per count, preceded by
    the full order-2 weight and then the full order-1 weight if those orders predict it.
    """

    def __init__(self, n_symbols: int, n_lanes: int, n_steps: int):
        self.history = np.zeros((n_steps, n_lanes), np.int32)
        self._outcomes = np.zeros((n_steps, n_lanes), np.uint8)
        self._step = self._updated = 0
        self._counts = np.ones(n_symbols, np.int64)
        self._wins = np.ones(3 * MIXER_CONTEXTS, np.int64)
        self._after_one = np.zeros(n_symbols, np.int64)
        # Each entry packs a context into its high bits and the symbol that followed it into its low bits.
        self._after_two = np.zeros(ORDER_2_SLOTS, np.int64)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._streak = np.zeros(n_lanes, np.uint8)
        self._update()

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and the mixing weights of all orders."""
        self._slot = (self._before_last * ORDER_2_HASH_MULTIPLIER + self._last) & (
            ORDER_2_SLOTS - 1
        )
        self._context = ((self._before_last << SYMBOL_BITS) | self._last) << SYMBOL_BITS
        entry = self._after_two.take(self._slot) ^ self._context
        self._guess_1, self._guess_2 = self._after_one.take(self._last), entry & (
            BLOCK_IDS - 1
        )
        is_known = entry == self._guess_2
        orders_agree = self._guess_1 == self._guess_2
        self._situation = (
            self._streak
            + is_known.view(np.uint8) * 8
            + orders_agree.view(np.uint8) * 16
        )
        self._unit, self._weight_1, self._weight_2 = self._weights.take(
            self._situation, axis=1
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (cumulative probability) and width (probability) of each symbol's interval."""
        start = self._unit * self._below.take(symbols)
        start += self._weight_1 * (self._guess_1 < symbols) + self._weight_2 * (
            self._guess_2 < symbols
        )
        width = self._unit * self._counts.take(symbols)
        width += self._weight_1 * (self._guess_1 == symbols) + self._weight_2 * (
            self._guess_2 == symbols
        )
        return start, width

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the symbols at ``target`` by subtracting the order-1 and order-2 weights and looking up the count."""
        if self._symbol_of_count is None:
            self._symbol_of_count = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._counts
            )
        is_order_1_first = self._guess_1 < self._guess_2
        start_1 = (
            self._unit * self._below.take(self._guess_1)
            + self._weight_2 * ~is_order_1_first
        )
        start_2 = (
            self._unit * self._below.take(self._guess_2)
            + self._weight_1 * is_order_1_first
        )
        weight_below = np.minimum(np.maximum(target, start_1) - start_1, self._weight_1)
        weight_below += np.minimum(
            np.maximum(target, start_2) - start_2, self._weight_2
        )
        return self._symbol_of_count.take((target - weight_below) // self._unit).astype(
            np.int64
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Record a hit for the highest correct order and advance. If lanes share a context, the last write wins."""
        hit_1 = (symbols == self._guess_1).view(np.uint8)
        hit_2 = (symbols == self._guess_2).view(np.uint8)
        self._outcomes[self._step] = (
            np.maximum(hit_1, hit_2 + hit_2) * MIXER_CONTEXTS + self._situation
        )
        self.history[self._step] = symbols
        self._after_one[self._last] = symbols
        self._after_two[self._slot] = self._context | symbols
        self._streak = (self._streak + self._streak + hit_2) & 7
        self._last, self._before_last = symbols, self._last
        self._step += 1
        if len(self.history) > self._step > self._updated * 3 // 2:
            self._update()

    def _update(self) -> None:
        """Refresh the order-0 counts and mixing weights. Runs at increasing intervals to amortize the cost."""
        new_steps, self._updated = slice(self._updated, self._step), self._step
        self._counts += np.bincount(
            self.history[new_steps].ravel(), minlength=len(self._counts)
        )
        self._wins += np.bincount(
            self._outcomes[new_steps].ravel(), minlength=len(self._wins)
        )
        self._below, self._symbol_of_count = lengths_to_offsets(self._counts), None

        # Reserve one unit per count so that no symbol has zero probability.
        hits = self._wins.reshape(3, MIXER_CONTEXTS)
        total = self._below[-1]
        self._weights = hits * (((1 << PROBABILITY_BITS) - total) // hits.sum(axis=0))
        self._weights[0] = self._weights[0] // total + 1


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to ``BLOCK_IDS`` unsigned 32-bit ids."""
    if not 0 < len(ids) <= BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids, not {len(ids)}")
    ids, (n_lanes, n_steps) = np.ascontiguousarray(ids, ID_TYPE), _lane_shape(len(ids))
    symbols, alphabet = pd.factorize(ids, sort=True)
    mixer = _ContextMixer(len(alphabet), n_lanes, n_steps)

    # A lane's code is the sum of its interval starts, each aligned to the last word of the range at that step.
    sums = np.zeros((n_steps + 2, n_lanes), np.int64)
    last_word = np.ones(n_lanes, np.int64)
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, MAX_RANGE)
    for step_symbols in (
        np.pad(symbols, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    ):
        mixer.predict()
        start, width = mixer.interval(step_symbols)
        mixer.learn(step_symbols)
        span >>= PROBABILITY_BITS
        low += span * start
        span *= width
        (renorm_lanes,) = (span < MIN_RANGE).nonzero()
        sums[last_word[renorm_lanes], renorm_lanes] = low[renorm_lanes]
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= WORD_BITS
        last_word[renorm_lanes] += 1

    # Any value in the final range is valid. There is almost always one ending in a zero word, which can be omitted.
    round_up = -low % (1 << WORD_BITS)
    is_rounded = round_up < span
    sums[last_word, np.arange(n_lanes)] = low + round_up * is_rounded
    words = _propagate_carries(sums.T[np.arange(len(sums)) <= last_word[:, None]])
    codes = np.delete(words, np.cumsum(last_word + 1)[is_rounded] - 1).tobytes()
    tables = zlib.compress(
        np.append(last_word + 1 - is_rounded, np.diff(alphabet, prepend=0)).astype(
            ID_TYPE
        )
    )
    body = HEADER.pack(MAGIC, len(ids), len(tables), zlib.crc32(ids)) + tables + codes
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block from ``encode_block`` into its ids. Raises ``CorruptBlockError`` if it is corrupt."""
    body = block[4:]
    if zlib.crc32(body).to_bytes(4, "little") != block[:4] or not body.startswith(
        MAGIC
    ):
        raise CorruptBlockError(
            "a block does not match its checksum, or is of another format"
        )
    _, n_ids, table_bytes, ids_checksum = HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    tables = np.frombuffer(
        zlib.decompress(body[HEADER.size : HEADER.size + table_bytes]), ID_TYPE
    )
    alphabet = np.cumsum(tables[n_lanes:], dtype=ID_TYPE)
    offsets = lengths_to_offsets(tables[:n_lanes])
    words = np.insert(
        np.frombuffer(body[HEADER.size + table_bytes :], ">u4").astype(np.int64),
        offsets[1:],
        0,
    )
    next_word = offsets[:-1] + np.arange(n_lanes) + 2

    mixer = _ContextMixer(len(alphabet), n_lanes, n_steps)
    code = (words[next_word - 2] << WORD_BITS) | words[next_word - 1]
    span = np.full(n_lanes, MAX_RANGE)
    for _ in range(n_steps):
        span >>= PROBABILITY_BITS
        mixer.predict()
        step_symbols = mixer.find(code // span)
        start, width = mixer.interval(step_symbols)
        mixer.learn(step_symbols)
        code -= span * start
        span *= width
        (renorm_lanes,) = (span < MIN_RANGE).nonzero()
        code[renorm_lanes] = (code[renorm_lanes] << WORD_BITS) | words.take(
            next_word[renorm_lanes]
        )
        span[renorm_lanes] <<= WORD_BITS
        next_word[renorm_lanes] += 1

    ids = alphabet.take(mixer.history.T.ravel()[:n_ids])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and their length. Positions past the last id are padded with the first symbol."""
    n_lanes = math.ceil(n_ids / IDS_PER_LANE)
    return n_lanes, math.ceil(n_ids / n_lanes)


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Add 64-bit values, each offset one word to the right of the previous one, and return the sum as words."""
    upper, lower = (
        int.from_bytes(half.astype(">u4").tobytes())
        for half in (sums >> WORD_BITS, sums)
    )
    return np.frombuffer(((upper << WORD_BITS) + lower).to_bytes(4 * len(sums)), ">u4")
