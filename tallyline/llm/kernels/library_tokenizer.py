"""Wrapper for a Hugging Face ``tokenizers`` tokenizer, loaded once per Python worker."""

import codecs
import json
from functools import cached_property, lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyline.llm.kernels.arrays import lengths_to_offsets
from tallyline.llm.kernels.piece_table import IdCache, LengthCache
from tallyline.llm.kernels.pretokens import PreTokenizer

# Bytes that byte-level vocabularies map to their own code point. The rest map to code points starting at 256.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


class LibraryTokenizer:
    """Produces the same ids as the library does on full texts, without added special tokens, truncation or padding.

    For a plain byte-level tokenizer, whose pre-tokens can be encoded independently, ``split`` is its ``PreTokenizer``.
    Otherwise ``split`` is None and full texts are passed to the library.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = {
            token.content: token_id
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }
        self._added_ids = {
            content.encode(): [token_id] for content, token_id in added_tokens.items()
        }
        extra_code_points = count(256)
        self._spelling = "".join(
            chr(byte if byte in PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        )
        self.split = (
            PreTokenizer(self._stay_together, list(added_tokens))
            if is_plain_byte_level(definition)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        if self.split:
            return self._id_cache.encode(self.split(texts))
        encoded = [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            np.array(list(map(len, encoded)))
        )

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Return the token ids of each pre-token."""
        tokenize = self._library.model.tokenize
        return [
            self._added_ids.get(piece)
            or [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(piece, "strict", self._spelling)[0]
                )
            ]
            for piece in pieces
        ]

    @cached_property
    def length_cache(self) -> LengthCache:
        """Per-worker cache of token counts, keyed by pre-token."""
        return LengthCache(self.encode_pieces)

    @cached_property
    def _id_cache(self) -> IdCache:
        return IdCache(self.encode_pieces)

    def _stay_together(self, characters: str) -> bool:
        return len(self._library.pre_tokenizer.pre_tokenize_str(characters)) == 1


def is_plain_byte_level(definition: str) -> bool:
    """Return whether the tokenizer only splits on the standard byte-level regex and applies BPE to each pre-token."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not model.get("dropout")
        and not any(
            token.get(option)
            for token in config.get("added_tokens", ())
            for option in matching_options
        )
    )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> LibraryTokenizer:
    """Load a tokenizer from its JSON definition. The instance and its caches are reused across tasks."""
    return LibraryTokenizer(definition)
