"""Store a corpus as a single stream of token ids, compressed with the context-mixing range coder.

The stream is split into shards, one per file, and each shard into segments of whole documents. A segment lists its
documents and holds their token ids as self-contained, checksummed blocks (see ``kernels.range_coder``). Segments
are stored as rows of uncompressed Parquet files, so Spark commits them safely on any file system.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm.columns import sanitize_text
from tallyline.llm.kernels.arrays import (
    binary_runs,
    list_runs,
    lengths_to_offsets,
    slice_texts,
)
from tallyline.llm.kernels.library_tokenizer import load_tokenizer
from tallyline.llm.kernels.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tallyline.llm.workers import read_vocabulary, ship_package
from tallyline.operators.joins import join_lookup
from tallyline.sources.workspace import materialize

SEGMENT_SCHEMA = "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
# Small row groups keep reader and writer memory usage low, and let multiple tasks read one shard.
FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 12 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the token ids to a new directory.

    Documents are sorted by ascending id, nulls last, with ties broken by a hash of the text. Duplicate rows
    are preserved. A null or empty text is written as just ``end_id``. Empty input produces a directory with no
    segments. Other columns are not stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(read_vocabulary(spark, tokenizer))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer_json.value)
        start = 0
        for rows in (
            batch[part] for batch in batches for part in slice_texts(batch["text"])
        ):
            ids, offsets = encoder.encode(rows["text"])
            ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": rows["shard"][:1],
                    "start": [start],
                    "n_ids": [len(ids)],
                    "doc_ids": list_runs(rows["doc_id"], [0, len(rows)]),
                    "lengths": [np.diff(offsets) + 1],
                    "blocks": [
                        list(
                            map(
                                encode_block,
                                np.array_split(ids, math.ceil(len(ids) / BLOCK_IDS)),
                            )
                        )
                    ],
                }
            )
            start += len(ids)

    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = docs.select(
        named(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    shards = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
    )
    shards.mapInArrow(encode_segments, SEGMENT_SCHEMA).write.options(
        **FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each stored document as (doc_id, start, n_tokens, ids), where ``start`` is its offset in the stream.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. A corrupt
    block fails the read.
    """
    ship_package(spark)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _decode_segment(segment, packed)
            for batch in batches
            for segment in batch.to_struct_array()
        )

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    joined = join_lookup(
        segments,
        materialize(shard_sizes.select("shard", shard_offset.alias("ids_before"))),
        ["shard"],
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return joined.withColumn("start", F.col("start") + F.col("ids_before")).mapInArrow(
        decode_segments, schema
    )


def _decode_segment(segment: pa.StructScalar, packed: bool) -> pa.RecordBatch:
    ids = np.concatenate(list(map(decode_block, segment["blocks"].as_py())))
    offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
    if len(ids) != offsets[-1]:
        raise CorruptBlockError(
            f"a segment of shard {segment['shard']} holds {len(ids)} ids and lists {offsets[-1]}"
        )
    return pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values,
            "start": segment["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                binary_runs(ids, offsets).cast(pa.binary())
                if packed
                else list_runs(ids.astype(np.int64), offsets)
            ),
        }
    )
