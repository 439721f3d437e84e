"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, STOC 2002).

A vector's signature in a hash table records which side of each of that table's hyperplanes it lies on. Vectors
that share a signature in any table are compared by exact cosine similarity, in tiles (see ``linking``), and
matching pairs are clustered with connected components.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm.kernels.arrays import flatten_lists
from tallyline.llm.linking import BLOCK_ROWS, Similarity, cluster_similar_rows
from tallyline.llm.workers import ship_package
from tallyline.sources.workspace import materialize

# Each hash table has about 2 ** 8 buckets per vector, so unrelated vectors rarely collide.
EXTRA_SIGNATURE_BITS = 8
MAX_SIGNATURE_BITS = 62
VECTOR_BATCH_SIZE = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.995,
    n_bits: int | None = None,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (its cluster's lowest id) and ``kept`` (true for that id).

    Two vectors match only if their double-precision cosine similarity is at least ``threshold`` and they have the same
    value in the ``within`` column, if given. Enough hash tables are used to find a pair exactly at the threshold with
    probability ``recall``, and higher for closer pairs. ``n_bits`` per table is derived from the row count by default.

    A vector never matches if it is null, empty or all zeros, contains a null or non-finite value, or has a null
    ``within`` value. Vectors of different dimensions never match. Duplicate rows are preserved and match each
    other. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    ship_package(vectors.sparkSession)
    n_bits = min(
        n_bits or vectors.count().bit_length() + EXTRA_SIGNATURE_BITS,
        MAX_SIGNATURE_BITS,
    )
    n_tables = required_lsh_tables(threshold, recall, n_bits)

    @F.arrow_udf("digest binary, signatures array<long>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        return _compute_signatures(batch, n_tables, n_bits, seed)

    vector = named(vector_column)
    group_key = named(within).cast("string") if within else F.lit("")
    blocking_key = F.concat(F.size(vector).cast("string"), F.lit(" "), group_key)
    keyed_df = vectors.select(
        named(id_column).alias("id"),
        blocking_key.alias("space"),
        vector.alias("vector"),
    )
    hashed_df = keyed_df.select("*", F.inline(F.array(hash_vectors("vector"))))
    bucket_keys = F.transform(
        "signatures",
        lambda signature, table_index: F.xxhash64("space", table_index, signature),
    )
    fingerprint = F.concat("digest", F.col("space").cast("binary"))
    indexed_df = hashed_df.withColumns(
        {"row": F.monotonically_increasing_id(), "fingerprint": fingerprint}
    )
    materialized_df = materialize(indexed_df.drop("digest"))

    similarity = Similarity(
        bucket_keys,
        F.size("vector"),
        Fraction(1),
        ("space", "vector"),
        partial(_meets_cosine_threshold, threshold),
    )
    clusters_df = cluster_similar_rows(materialized_df, similarity, block_rows)
    is_representative = F.coalesce(F.col("id") == F.col("component_id"), "is_first")
    return clusters_df.select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def required_lsh_tables(threshold: float, recall: float, n_bits: int) -> int:
    """Return the number of hash tables needed for a pair at ``threshold`` to collide with probability ``recall``."""
    collision_probability = (1 - math.acos(threshold) / math.pi) ** n_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))


def _compute_signatures(
    vectors: pa.Array, n_tables: int, n_bits: int, seed: int
) -> pa.Array:
    """Compute each vector's digest and LSH signatures; both are null for null, empty, zero or non-finite vectors."""
    digests = [None] * len(vectors)
    signatures = [None] * len(vectors)
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        hyperplanes = np.random.RandomState([seed, dim]).standard_normal(
            (dim, n_tables * n_bits)
        )
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.split(
            same_dim_rows,
            range(VECTOR_BATCH_SIZE, len(same_dim_rows), VECTOR_BATCH_SIZE),
        ):
            matrix = _as_matrix(vectors.take(rows))
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            sign_bits = (_rescale_rows(matrix[is_valid]) @ hyperplanes > 0).reshape(
                -1, n_tables, n_bits
            )
            for row, vector, signature in zip(
                rows[is_valid], matrix[is_valid], sign_bits @ (1 << np.arange(n_bits))
            ):
                digests[row], signatures[row] = (
                    xxhash.xxh3_128_digest(vector),
                    signature,
                )
    fields = [
        pa.array(digests, pa.binary()),
        pa.array(signatures, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "signatures"])


def _meets_cosine_threshold(
    threshold: float, left: pa.Table, right: pa.Table
) -> np.ndarray:
    is_match = np.zeros((len(left), len(right)), bool)
    for blocking_key in left["space"].unique():
        rows = [
            np.flatnonzero(pc.equal(side["space"], blocking_key).to_numpy())
            for side in (left, right)
        ]
        if len(rows[1]):
            a, b = (
                _rescale_rows(_as_matrix(side["vector"].take(indices)))
                for side, indices in zip((left, right), rows)
            )
            similarities = (
                a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            )
            is_match[np.ix_(*rows)] = similarities >= threshold
    return is_match


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, with NaN for null elements."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squares do not overflow or underflow. Cosine similarity is unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
