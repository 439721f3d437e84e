"""Byte-level BPE encoding and decoding with a SentencePiece model that is serialised from a rank file.

Both operations are row-wise and need no shuffle. Duplicate rows are preserved, and empty input produces
empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm.columns import columns_except, sanitize_text, with_struct_fields
from tallyline.llm.kernels.arrays import (
    binary_runs,
    flatten_lists,
    list_runs,
    slice_by_size,
)
from tallyline.llm.kernels.piece_model import load_model
from tallyline.llm.workers import read_vocabulary, ship_package, make_text_udf

IDS_PER_SLICE = 1 << 19


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full text with the rank file at ``ranks_path``, adding ``ids`` and ``n_tokens`` columns.

    Each pre-token is encoded independently, with no special tokens. Null and empty texts produce no ids.
    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. ``with_decoded`` also adds
    the output of ``decode`` in the same pass, using one Python worker per task instead of two.
    """
    spark = docs.sparkSession
    vocab_broadcast = spark.sparkContext.broadcast(read_vocabulary(spark, ranks_path))

    def encode_batch(texts: pa.Array) -> dict:
        model = load_model(vocab_broadcast.value)
        ids, offsets = model.encode(texts)
        encoded = {
            "ids": (binary_runs if packed else list_runs)(ids, offsets),
            "n_tokens": np.diff(offsets),
        }
        return (
            encoded | {"decoded": model.decode(ids, offsets)}
            if with_decoded
            else encoded
        )

    schema = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded binary" * with_decoded
    )
    return with_struct_fields(
        docs, make_text_udf(spark, encode_batch, schema)(sanitize_text(text_column))
    )


def decode(
    encoded_df: DataFrame, ranks_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode token id arrays into a ``decoded`` column. Null ids produce no bytes; an unknown id raises an error.

    The result is binary because a partial token sequence may end in the middle of a character.
    """
    spark = encoded_df.sparkSession
    ship_package(spark)
    vocab_broadcast = spark.sparkContext.broadcast(read_vocabulary(spark, ranks_path))

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        model = load_model(vocab_broadcast.value)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = [
            model.decode(*flatten_lists(id_lists[rows]))
            for rows in slice_by_size(lengths, IDS_PER_SLICE)
        ]
        return (
            pa.chunked_array(chunks, pa.large_binary())
            .cast(pa.binary())
            .combine_chunks()
        )

    return encoded_df.select(
        *columns_except(encoded_df, ["decoded"]),
        decode_batch(named(ids_column)).alias("decoded"),
    )
