"""Exact token counts using a two-tier pre-token lookup, without shuffling pre-tokens.

The first tier is a compact hash table with the token counts of the most frequent pre-tokens, broadcast to all
workers. Misses fall through to the second tier, a per-worker cache backed by the tokenizer.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.columns import sanitize_text, with_struct_fields
from tallyline.llm.kernels.arrays import run_sums, slice_texts
from tallyline.llm.kernels.library_tokenizer import is_plain_byte_level, load_tokenizer
from tallyline.llm.kernels.piece_table import MAX_PIECE_BYTES, PieceTable
from tallyline.llm.workers import read_vocabulary, ship_package, make_text_udf

# The broadcast table uses about 40 bytes per entry.
MAX_TABLE_ENTRIES = 250_000
SAMPLE_DOCUMENTS = 5_000


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    count_table: PieceTable | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text according to a ``tokenizers`` file.

    No special tokens are added; a special token that appears in the text counts as one. Null and empty texts count
    as 0. Rows are counted independently, and empty input gives empty output. ``count_table`` is the first-tier
    lookup, built from ``docs`` if omitted; it only affects performance. Tokenizers other than plain byte-level BPE
    have no pre-tokens to look up, so they encode the full text instead.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_vocabulary(spark, tokenizer))
    broadcast_table = spark.sparkContext.broadcast(
        count_table or build_token_count_table(docs, tokenizer, text_column)
    )

    def count_batch(texts: pa.Array) -> dict:
        encoder = load_tokenizer(tokenizer_json.value)
        if not encoder.split:
            return {"n_tokens": np.diff(encoder.encode(texts)[1])}
        pieces = encoder.split(texts)
        lengths = broadcast_table.value.get(pieces.distinct).astype(np.int32)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = encoder.length_cache.lengths(
            pieces.distinct.take(miss_indices)
        )
        return {"n_tokens": run_sums(lengths.take(pieces.codes), pieces.offsets)}

    return with_struct_fields(
        docs,
        make_text_udf(spark, count_batch, "n_tokens long")(sanitize_text(text_column)),
    )


def build_token_count_table(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    entries: int = MAX_TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> PieceTable:
    """Build a token count lookup for the most frequent pre-tokens in a sample of about ``sample_documents`` texts.

    The table holds at most ``entries`` pre-tokens. Reuse it for other corpora with the same tokenizer to skip this pass.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer)
    if not is_plain_byte_level(tokenizer_json):
        return PieceTable(0, np.uint8)
    ship_package(spark)

    def find_frequent_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer_json)
        counts = Counter()
        for pieces in (
            encoder.split(batch[0][part])
            for batch in batches
            for part in slice_texts(batch[0])
        ):
            counts.update(
                dict(
                    zip(
                        pieces.distinct.to_numpy(zero_copy_only=False),
                        np.bincount(pieces.codes).tolist(),
                    )
                )
            )
        top_pieces = [
            piece for piece, _ in counts.most_common() if len(piece) <= MAX_PIECE_BYTES
        ][:entries]
        lengths = [len(ids) for ids in encoder.encode_pieces(top_pieces)]
        yield pa.record_batch(
            {
                "piece": pa.array(top_pieces, pa.binary()),
                "length": pa.array(lengths, pa.int8()),
            }
        )

    fraction = min(1.0, sample_documents / max(docs.count(), 1))
    sample = (
        docs.sample(fraction, seed)
        .select(sanitize_text(text_column).alias("text"))
        .repartition(1)
    )
    piece_lengths = sample.mapInArrow(
        find_frequent_pieces, "piece binary, length byte"
    ).toArrow()
    table = PieceTable(piece_lengths.num_rows, np.uint8)
    table.add(piece_lengths["piece"], piece_lengths["length"].to_numpy())
    return table
