"""Vectorized pre-tokenization for byte-level BPE tokenizers.

A tokenizer encodes each pre-token independently, and a few pre-tokens make up most of a corpus. Splitting whole
batches and encoding each distinct pre-token once is many times faster than encoding one text at a time.
"""

import re
import sys
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyline.llm.kernels.arrays import Pieces, binary_runs, flatten_bytes

# The byte-level BPE split pattern, and the contraction suffixes it keeps attached to an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

UNSEEN, LETTER, NUMBER, OTHER, WHITE_SPACE = range(5)
# A character belongs to a class if it forms a single pre-token with that class's probe character.
PROBES = {LETTER: "a", NUMBER: "1", OTHER: "!"}


class PreTokenizer:
    """Splits a batch of texts into the matches of ``SPLIT_PATTERN``.

    Tokenizer libraries support different Unicode versions, so each character is classified on first use with
    ``is_single_pretoken``, which reports whether the reference library keeps two characters in one pre-token. Each
    of ``special_tokens`` is its own pre-token, and the text on either side of it is split independently.
    """

    def __init__(
        self,
        is_single_pretoken: Callable[[str], bool],
        special_tokens: Sequence[str] = (),
    ):
        self._stay_together = is_single_pretoken
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._learn(np.arange(128))

    def __call__(self, texts: pa.Array) -> Pieces:
        """Return the pre-tokens of each text as UTF-8 bytes."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._find_specials(data, offsets)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = True
        boundaries[np.array(special_spans, np.int64)] = True

        classes = self._kinds_of_bytes(data)
        splits = boundaries.copy()
        splits[1:-1] |= classes[1:] != classes[:-1]
        _split_last_whitespace(data, classes, boundaries, splits)
        _join_contractions(data, boundaries, splits)
        for start, stop in special_spans:
            splits[start + 1 : stop] = False

        positions = np.flatnonzero(splits)
        return Pieces.of(
            binary_runs(data, positions), np.searchsorted(positions, offsets)
        )

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._special is None or not self._special.search(data.data):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._special.finditer(data.data, *bounds)
        ]

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data.data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            matches = (
                class_id
                for class_id, probe in PROBES.items()
                if self._stay_together(probe + chr(code_point))
            )
            self._kinds[code_point] = next(matches, WHITE_SPACE)


def _split_last_whitespace(
    data: np.ndarray, classes: np.ndarray, boundaries: np.ndarray, splits: np.ndarray
) -> None:
    """Split off the last whitespace character before other text, attaching it to that text if it is a plain space."""
    last_positions = np.flatnonzero(
        (classes == WHITE_SPACE) & splits[1:] & ~boundaries[1:]
    )
    splits[last_positions + 1] = data[last_positions] != ord(" ")
    while (is_continuation_byte := data[last_positions] & 0xC0 == 0x80).any():
        last_positions -= is_continuation_byte
    splits[last_positions] = True


def _join_contractions(
    data: np.ndarray, boundaries: np.ndarray, splits: np.ndarray
) -> None:
    """Merge each apostrophe that starts a pre-token with the contraction suffix that follows it, if any."""
    apostrophes = np.flatnonzero((data == ord("'")) & splits[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        splits[matches + 1] = False
        splits[matches + 1 + len(suffix)] = True
