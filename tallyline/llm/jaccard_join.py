"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives the overlap of every pair. Size-based
filters prune nearly all of that product before it is computed. For a threshold t and a document with s shingles:

- Overlap filter: a match needs an overlap of t * s, so skip the document if it shares fewer with the whole corpus.
- Prefix filter: with the shared shingles sorted rarest first, a match must contain one before the last t * s - 1.
- Length filter: a match must have at least t * s shingles.

The remaining candidates are multiplied tile by tile (see ``linking``). Text is never shuffled, and shingles are
shuffled only as hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.functions.rows import named
from tallyline.llm.columns import sanitize_text
from tallyline.llm.kernels.arrays import slice_texts
from tallyline.llm.kernels.incidence import (
    assemble_row_block,
    shingle_row_block,
    count_overlaps,
    rank_block,
)
from tallyline.llm.linking import BLOCK_ROWS, Similarity, cluster_similar_rows
from tallyline.llm.workers import ship_package
from tallyline.operators.grouping import union_by_name
from tallyline.operators.joins import split_by_prefilter
from tallyline.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Bytes of input text per row block and per column block. A task uses about 15 times this much memory.
ROW_BLOCK_BYTES = 4 << 20
COLUMN_BLOCK_BYTES = 8 << 20
MIN_COLUMN_BLOCKS = 8


def find_similar_documents(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (minimum id in its connected component) and ``n_links``.

    Each document is represented as its set of word ``n``-grams after ASCII lowercasing; a text with fewer than
    ``n`` words is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    Null texts and texts with no words are never linked. Each row is a separate document, so duplicate rows link
    to each other. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(
        docs, n, threshold, id_column, text_column, block_rows
    )
    return clusters.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_similar_documents`` component, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words. A fixed-size Bloom filter lets
    most unaffected rows bypass the shuffle.
    """
    by_document = _cluster_documents(
        docs, n, threshold, id_column, text_column, BLOCK_ROWS
    ).groupBy("document")
    keep_flags = by_document.agg(
        F.bool_or("is_first").alias("stays"), F.count("*").alias("repeats")
    )
    duplicates = materialize(keep_flags.where("NOT stays OR repeats > 1"))
    row_struct = F.struct(*map(named, docs.columns)).alias("row")
    keyed = docs.select(
        _document_key(id_column, text_column).alias("document"), row_struct
    )
    candidates, unaffected = split_by_prefilter(keyed, duplicates.select("document"))
    flagged = (
        union_by_name([candidates, duplicates])
        .groupBy("document")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.bool_and("stays").alias("stays"),
        )
    )
    return unaffected.select("row.*").union(
        flagged.where("stays IS NOT FALSE").select("row.*")
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return F.struct(
        named(id_column).alias("id"), F.xxhash64(named(text_column)).alias("text_hash")
    )


def _cluster_documents(
    docs: DataFrame,
    n: int,
    threshold: float,
    id_column: str,
    text_column: str,
    block_rows: int,
) -> DataFrame:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n must be at least 1, and the threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator()
    texts = docs.select(
        _document_key(id_column, text_column).alias("document"),
        sanitize_text(text_column).alias("text"),
    )
    matrix = materialize(
        _build_incidence_rows(texts, n, ratio).withColumn("id", F.col("document.id"))
    )
    similarity = Similarity(
        keys=F.slice("columns", 1, F.col("prefix_length").cast("int")),
        size=F.col("n_shingles"),
        size_ratio=ratio,
        payload=("n_shingles", "columns"),
        compare=partial(_meets_jaccard_threshold, ratio),
    )
    return cluster_similar_rows(matrix, similarity, block_rows)


def _build_incidence_rows(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Compute corpus-wide shingle frequencies and return each row's shared shingles (see ``kernels.incidence``)."""
    spark = texts.sparkSession
    ship_package(spark)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(
        text_bytes // COLUMN_BLOCK_BYTES + 1,
        spark.sparkContext.defaultParallelism,
        MIN_COLUMN_BLOCKS,
    )
    document_type = texts.schema["document"].dataType.simpleString()
    piece_schema = StructType.fromDDL(
        f"slab long, block int, shingles binary, counts binary, cells binary, documents array<{document_type}>"
    )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_block in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"], ROW_BLOCK_BYTES)
        ):
            yield from shingle_row_block(row_block, n, n_blocks).cast(
                to_arrow_schema(piece_schema)
            ).to_batches()

    # Sort so that a retried task produces the same row blocks, keeping pieces from different attempts consistent.
    indexed = texts.sortWithinPartitions("document").withColumn(
        "row", F.monotonically_increasing_id()
    )
    by_block = indexed.mapInArrow(shingle_partition, piece_schema).repartitionById(
        n_blocks, "block"
    )
    ranked = by_block.groupBy("block").applyInArrow(rank_block, piece_schema)
    return ranked.groupBy("slab").applyInArrow(
        lambda pieces: assemble_row_block(pieces, threshold),
        f"row long, document {document_type}, n_shingles long, fingerprint binary, columns array<long>, prefix_length long",
    )


def _meets_jaccard_threshold(
    threshold: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    overlaps = count_overlaps(left["columns"], right["columns"])
    unions = (
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - overlaps
    )
    return overlaps * threshold.denominator >= unions * threshold.numerator
