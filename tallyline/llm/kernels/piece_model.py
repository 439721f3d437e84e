"""Build a SentencePiece BPE model directly from the ranks of a byte-level vocabulary, without training.

SentencePiece merges characters, so each byte is mapped to a distinct character. It always merges the
highest-scoring pair, the leftmost on ties, so scoring each piece by its negative rank reproduces the
vocabulary's merge order exactly.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from tallyline.llm.kernels.arrays import binary_runs, flatten_bytes
from tallyline.llm.kernels.piece_table import IdCache
from tallyline.llm.kernels.pretokens import PROBES, SPLIT_PATTERN, PreTokenizer

# Characters representing bytes 0 to 255. All are letters, so SentencePiece gives none of them special handling.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE = 3
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
UNKNOWN_PIECE, BPE_MODEL = 2, 2


def parse_ranks(content: str) -> list[bytes]:
    """Parse a rank file into tokens sorted by rank. Each line holds a Base64-encoded token and its rank."""
    ranked = sorted(
        (int(rank), token)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    )
    tokens = [base64.b64decode(token) for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(set(tokens)))):
        raise ValueError("the ranks must number distinct tokens from 0 without gaps")
    if sum(len(token) == 1 for token in tokens) != 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return tokens


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a model protobuf in which piece ``i`` is ``tokens[i]``. The required unknown piece comes last."""
    scored = (
        (_bytes_to_piece(token), -float(rank)) for rank, token in enumerate(tokens)
    )
    pieces = [
        _encode_field(PIECE_TEXT, text) + _encode_field(PIECE_SCORE, score)
        for text, score in scored
    ]
    pieces.append(
        _encode_field(PIECE_TEXT, "<unk>") + _encode_field(PIECE_TYPE, UNKNOWN_PIECE)
    )
    disabled_options = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    normalizer = _encode_field(NORMALIZER_NAME, "identity") + b"".join(
        _encode_field(option, False) for option in disabled_options
    )
    settings = _encode_field(
        MODEL_TRAINER, _encode_field(TRAINER_MODEL_TYPE, BPE_MODEL)
    ) + _encode_field(MODEL_NORMALIZER, normalizer)
    return b"".join(_encode_field(MODEL_PIECES, piece) for piece in pieces) + settings


class PieceModel:
    """Encodes texts to token ids (ranks) and decodes token ids back to bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._processor = SentencePieceProcessor(model_proto=serialise_model(tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        return self._cache.encode(self._split(texts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each run of token ids to bytes."""
        if not ((ids >= 0) & (ids < len(self._ranks))).all():
            raise ValueError(f"token ids must lie from 0 to {len(self._ranks) - 1}")
        data, token_offsets = flatten_bytes(self._bytes_of_id.take(ids))
        return binary_runs(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        merged = self._processor.encode(
            [_bytes_to_piece(piece) for piece in pieces], num_threads=1
        )
        # A pre-token in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        return [
            [self._ranks[piece]] if piece in self._ranks else ids
            for piece, ids in zip(pieces, merged)
        ]

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(self._encode_pieces)

    @cached_property
    def _bytes_of_id(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
        token_bytes = [
            codecs.charmap_encode(piece, "ignore", CHARACTER_BYTES)[0]
            for piece in pieces
        ]
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _split(self) -> PreTokenizer:
        """Pre-tokenizer that follows tiktoken's Unicode letter and number classes, as tiktoken defines rank files.

        The classes are detected with a stub vocabulary whose only merges join a probe to the following byte.
        """
        stub_vocab = [
            prefix.encode() + bytes([byte])
            for prefix in ("", *PROBES.values())
            for byte in range(256)
        ]
        ranks = {token: rank for rank, token in enumerate(stub_vocab)}
        probe_encoding = tiktoken.Encoding(
            "probes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return PreTokenizer(
            lambda characters: probe_encoding.encode_ordinary(characters)[0] >= 256
        )


@lru_cache(maxsize=1)
def load_model(rank_file: str) -> PieceModel:
    """Load a model from the contents of a rank file. The instance and its cache are reused across tasks."""
    return PieceModel(parse_ranks(rank_file))


def _bytes_to_piece(data: bytes) -> str:
    """Convert bytes to a piece. Pieces cannot be empty, so ``b""`` maps to a placeholder outside the byte alphabet."""
    return codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0] or "<empty>"


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single protobuf field."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
