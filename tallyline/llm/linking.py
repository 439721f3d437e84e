"""Cluster similar rows by blocking keys without materializing candidate pairs.

Rows that share a key are candidate matches. A self-join on the key would emit every pair in a group of
near-duplicates, once per shared key. Instead:

1. Exact duplicates are collapsed into one *node*.
2. Nodes are grouped into *blocks* by the lowest-hashed node they share a key with, so near-duplicates usually
   land in the same block. Oversized blocks are split.
3. Two blocks are compared, once, if they share a key and their node sizes allow a link. The larger block (the
   host) and the smaller (the guest) are assigned to a *tile* of bounded size, where one task compares their nodes
   as two matrices.
4. Each tile emits one row per linked node, with its link count in that tile and the lowest node it reaches.
   Distributed connected components then merges these partial results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components
from tallyline.operators.joins import join_lookup
from tallyline.sources.workspace import materialize

BLOCK_ROWS = 1024
# A node with more values than this counts as multiple rows toward the block size.
NUMBERS_PER_ROW = 1024

Compare = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """The criteria for linking two rows.

    Rows are candidates if their ``keys`` arrays overlap and the smaller ``size`` is at least ``size_ratio`` of
    the larger. ``compare`` takes the ``payload`` columns of two sets of rows and returns a mask of linked pairs.
    """

    keys: Column
    size: Column
    size_ratio: Fraction
    payload: tuple[str, ...]
    compare: Compare


def cluster_similar_rows(
    df: DataFrame, similarity: Similarity, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum ``id``) and ``is_first`` (one row with that id).

    ``df`` must be materialized and have a unique numeric ``row``, an ``id``, and a ``fingerprint`` that is equal for
    exact duplicates and null for rows that cannot be linked.
    """
    linkable = df.filter(F.col("fingerprint").isNotNull())
    first_row = F.min(
        F.struct(F.col("id").isNull().alias("is_unnamed"), "id", "row")
    ).alias("first")
    by_fingerprint = linkable.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(
            F.min("row").alias("node"), F.count("*").alias("copies"), first_row
        )
    )
    payloads = linkable.withColumnRenamed("row", "node")

    keyed_nodes = payloads.select(
        "node", similarity.size.alias("size"), similarity.keys.alias("keys")
    )
    blocks = _assign_blocks(
        keyed_nodes.join(nodes.select("node", "copies"), "node"), block_rows
    )
    tile_nodes = blocks.select("node", "copies", "block").join(
        _assign_tiles(blocks, similarity.size_ratio, block_rows), "block"
    )
    tiles = tile_nodes.join(
        payloads.select("node", *similarity.payload), "node"
    ).groupBy("host", "sitting")
    compare = partial(_compare_tile, similarity.compare)
    tile_links = materialize(
        tiles.applyInArrow(
            lambda tile: compare(tile), "node long, neighbour long, n_links long"
        )
    )

    components = _summarize_components(nodes, tile_links)
    is_first = (F.col("row") == F.col("first.row")).alias("is_first")
    linked = join_lookup(linkable, components, ["fingerprint"]).select(
        *df.columns, "n_links", "first.id", is_first
    )
    unlinkable = df.filter(F.col("fingerprint").isNull()).select(
        "*", F.lit(0), "id", F.lit(True)
    )
    return linked.toDF(*df.columns, "n_links", "component_id", "is_first").union(
        unlinkable
    )


def _assign_blocks(keyed_nodes: DataFrame, block_rows: int) -> DataFrame:
    """Return the nodes that share a key with another, with their shared ``keys``, ``block`` and block ``load``."""
    postings = keyed_nodes.select(
        "node", "copies", "size", F.explode("keys").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        F.min(F.xxhash64("node")).alias("leader"), F.count("*").alias("holders")
    )
    shared_postings = join_lookup(
        postings, materialize(key_stats.filter("holders > 1").drop("holders")), ["key"]
    )
    by_node = shared_postings.groupBy("node", "copies", "size")
    anchored = materialize(
        by_node.agg(
            F.min("leader").alias("anchor"), F.collect_list("key").alias("keys")
        )
    )

    load = F.sum(F.ceil(F.col("size") / NUMBERS_PER_ROW))
    n_parts = F.ceil(load / block_rows)
    splits = materialize(
        anchored.groupBy("anchor").agg(
            n_parts.alias("parts"), F.ceil(load / n_parts).alias("load")
        )
    )
    block = F.struct("anchor", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    return join_lookup(anchored, splits, ["anchor"]).withColumn("block", block)


def _assign_tiles(
    blocks: DataFrame, size_ratio: Fraction, block_rows: int
) -> DataFrame:
    """Map each ``block`` to its tiles, keyed by ``host`` and index ``sitting``. Tile 0 compares a host to itself."""
    postings = blocks.select("load", "block", "size", F.explode("keys").alias("key"))
    size_bounds = postings.groupBy("key", F.struct("load", "block").alias("side")).agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )

    def meets_size_ratio(left: str, right: str) -> Column:
        return (
            F.col(f"{left}.most") * size_ratio.denominator
            >= F.col(f"{right}.least") * size_ratio.numerator
        )

    is_candidate = (
        (F.col("g.side") <= F.col("h.side"))
        & meets_size_ratio("g", "h")
        & meets_size_ratio("h", "g")
    )
    candidates = (
        size_bounds.alias("g").join(size_bounds.alias("h"), "key").filter(is_candidate)
    )
    block_pairs = candidates.select(
        F.col("h.side.block").alias("host"), "g.side.*"
    ).distinct()

    host_window = Window.partitionBy("host").orderBy(F.desc("load"), F.desc("block"))
    tile_index = F.floor((F.sum("load").over(host_window) - F.col("load")) / block_rows)
    tiled_pairs = block_pairs.withColumn("sitting", tile_index)
    tile_blocks = tiled_pairs.select(
        "host", "sitting", F.explode(F.array("host", "block")).alias("block")
    ).distinct()
    return tile_blocks.withColumn("is_guest", F.col("block") != F.col("host"))


def _compare_tile(compare: Compare, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    n_host_nodes = np.count_nonzero(~tile["is_guest"].to_numpy())
    right_offset = n_host_nodes if tile["sitting"][0].as_py() else 0
    left, right = np.nonzero(
        np.triu(compare(tile[:n_host_nodes], tile[right_offset:]), 1 - right_offset)
    )
    right += right_offset

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, right, labels[left])
        np.minimum.at(labels, left, labels[right])
        labels = labels[labels]
    return pa.table(
        {"node": nodes, "neighbour": nodes[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _summarize_components(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its per-row ``n_links`` and the ``first`` row of its component."""
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(tile_links.select("node", "neighbour"))
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    labelled = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    group = F.coalesce("component", "node").alias("group")
    members = materialize(labelled.select("fingerprint", "first", n_links, group))
    representatives = materialize(
        members.groupBy("group").agg(F.min("first").alias("first"))
    )
    return materialize(
        join_lookup(members.drop("first"), representatives, ["group"]).drop("group")
    )
