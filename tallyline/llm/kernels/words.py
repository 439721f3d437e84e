"""Word splitting and word n-gram hashing. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyline.llm.kernels.arrays import (
    Pieces,
    lengths_to_offsets,
    offsets_to_run_ids,
    expand_ranges,
)

# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> Pieces:
    """Split each text into words on ASCII whitespace."""
    split = pc.ascii_split_whitespace(texts)
    words = Pieces.of(split.values, split.offsets.to_numpy())
    # Drop the empty pieces produced by empty texts and by leading or trailing whitespace.
    is_word = (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]
    return Pieces(
        words.distinct, words.codes[is_word], lengths_to_offsets(is_word)[words.offsets]
    )


def shingle_hashes(words: Pieces, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``n``-word shingle and the per-text offsets into the hashes.

    A text with fewer than ``n`` words yields one shingle of all its words. A text with no words yields none.
    """
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    lengths = np.diff(words.offsets)
    padded = np.zeros(len(words.codes) + n * (len(lengths) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + n * offsets_to_run_ids(words.offsets)] = (
        word_hashes[words.codes]
    )
    hashes = np.zeros(len(padded) - n, np.uint64)
    for position in range(n):
        hashes += padded[position : position + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32

    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    return hashes[
        expand_ranges(words.offsets[:-1] + n * np.arange(len(lengths)), counts)
    ], lengths_to_offsets(counts)
