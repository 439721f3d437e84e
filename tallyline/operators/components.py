"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hashed node it is known to be connected to as its representative,
and nodes with the same representative merge. The graph shrinks by a constant factor per iteration in expectation,
so even a long chain takes a logarithmic number of progressively cheaper iterations, and no component has to fit
in one task. Each task also runs union-find on its local edges, which eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup
from tallyline.sources.workspace import materialize

# Approximate number of edges a task processes at a time. A chunk uses about 200 MB of memory.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (node, component) labels for an undirected graph of integer (node, neighbour) edges.

    Each component is labelled with one of its nodes. Nodes that only have self-loops are omitted.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_assign_representatives(edges, len(mappings), edges_per_chunk))
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "node", mappings[-1]), "neighbour", mappings[-1])
        )
    if not mappings:
        return edges.withColumnRenamed("neighbour", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel(mapping, "component", components))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops, and materialize the result to truncate lineage between iterations."""
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    endpoints = ("node", "neighbour")
    return materialize(
        non_loops.select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        ).distinct()
    )


def _assign_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return (node, component) for every node with an edge. Helpers are nested so they are pickled with the task."""

    def find_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
        """For each index below ``n_nodes``, return the smallest index reachable through the (left, right) edges."""
        root = np.arange(n_nodes)
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
        return root

    def find_chunk_candidates(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Rank a chunk's nodes by hash and return each one's lowest-ranked reachable node as its candidate."""
        node, neighbour, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_seen, inverse = np.unique(
            np.concatenate([node, neighbour]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate(hashes)[first_seen])
        left, right = np.argsort(hash_order)[inverse].reshape(2, -1)
        nodes = nodes[hash_order]
        return pa.record_batch(
            {"node": nodes, "offer": nodes[find_roots(left, right, len(nodes))]}
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield find_chunk_candidates(chunk)
                chunk = []
        if chunk:
            yield find_chunk_candidates(chunk)

    hashed = edges.select(
        "*",
        *[
            F.xxhash64(F.lit(seed), column).alias(f"{column}_hash")
            for column in edges.columns
        ],
    )
    candidates = hashed.mapInArrow(find_candidates, edges.toDF("node", "offer").schema)
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``. Unmatched nodes are unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_lookup(df, lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
