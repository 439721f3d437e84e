import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.kernels.arrays import Pieces
from tallyline.llm.kernels.piece_table import (
    MAX_PIECE_BYTES,
    IdCache,
    LengthCache,
    PieceTable,
)
from tallyline.llm.kernels.pretokens import SPLIT_PATTERN, PreTokenizer
from tallyline.llm.kernels.range_coder import (
    BLOCK_IDS,
    IDS_PER_LANE,
    CorruptBlockError,
    decode_block,
    encode_block,
)

TRICKY_TEXT = st.text("'strevmldS 1!\n\t 　é漢٣😀", max_size=20) | st.text(max_size=10)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_pre_tokenizer_matches_split_regex(texts):
    pre_tokenizer = PreTokenizer(
        lambda chars: len(regex.findall(SPLIT_PATTERN, chars)) == 1
    )
    pieces = pre_tokenizer(pa.array(texts, pa.string()))
    actual = [
        piece.decode() for piece in pieces.distinct.take(pieces.codes).to_pylist()
    ]
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [
        actual[start:stop] for start, stop in zip(pieces.offsets, pieces.offsets[1:])
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.integers(0, 30).map(bytes), unique=True, max_size=60
    )
)
def test_piece_table_finds_only_inserted_pieces_within_size_limit(pieces):
    table = PieceTable(30, np.int32)
    inserted = pieces[::2]
    table.add(pa.array(inserted, pa.binary()), np.arange(len(inserted)) + 1)
    expected = [
        (
            inserted.index(piece) + 1
            if piece in inserted and len(piece) <= MAX_PIECE_BYTES
            else 0
        )
        for piece in pieces
    ]
    assert table.get(pa.array(pieces, pa.binary())).tolist() == expected


def test_caches_handle_overflow_and_avoid_reencoding_within_capacity():
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.extend(pieces)
        return list(map(list, pieces))

    for capacity in (8, 1000):
        cache_misses.clear()
        id_cache = IdCache(encode_pieces, capacity)
        length_cache = LengthCache(encode_pieces, capacity)
        for start in range(0, 60, 3):
            words = [b"%d" % i for i in range(start, start + 6)] * 2
            pieces = Pieces.of(pa.array(words, pa.large_binary()), np.array([0, 12]))
            assert bytes(id_cache.encode(pieces)[0].tolist()) == b"".join(words)
            assert length_cache.lengths(pieces.distinct).tolist() == list(
                map(len, words[:6])
            )
    assert len(cache_misses) == 2 * len(set(cache_misses))


def test_range_coder_round_trips_edge_case_blocks():
    rng = np.random.default_rng(0)
    distinct_ids = rng.permutation(BLOCK_IDS) * (2**32 // BLOCK_IDS)
    constant_ids = np.zeros(BLOCK_IDS, np.int64)
    lane_end_outliers = np.where(
        np.arange(BLOCK_IDS) % IDS_PER_LANE > IDS_PER_LANE - 3, distinct_ids, 0
    )
    for ids in (
        np.array([2**32 - 1]),
        distinct_ids,
        constant_ids,
        lane_end_outliers,
        rng.zipf(1.3, 5001) % 50_000,
    ):
        assert np.array_equal(decode_block(encode_block(ids)), ids)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 30),
)
def test_range_coder_round_trips_arbitrary_ids(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    length = 100_000
    second_order_ids = [0, 1]
    while len(second_order_ids) < length:
        second_order_ids.append((second_order_ids[-1] + second_order_ids[-2]) % 25)
    uniform_ids = rng.integers(0, 25, length)
    skewed_ids = np.minimum(rng.geometric(0.6, length), 25)
    blocks = map(
        encode_block,
        [uniform_ids, skewed_ids, np.arange(length) % 25, np.array(second_order_ids)],
    )
    uniform_bits, skewed_bits, *predictable_bits = (
        8 * len(block) / length for block in blocks
    )
    assert uniform_bits == pytest.approx(np.log2(25), rel=0.05)
    assert skewed_bits < 2.1 and max(predictable_bits) < 0.5


@pytest.mark.parametrize("position", [0, 5, 9, 20, -1])
def test_decode_rejects_corrupt_block(position):
    # Simulate corruption with a bit flip and with truncation.
    block = encode_block(np.arange(100))
    flipped = bytearray(block)
    flipped[position] ^= 1
    for corrupt_block in (bytes(flipped), block[:position]):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
