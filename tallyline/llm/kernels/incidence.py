"""Kernels for the sparse incidence matrix, which has one row per document and one column per shingle.

A *row block* (``slab``) is a few megabytes of consecutive rows, and a *column block* (``block``) is a range of
shingle hashes. Each row block emits one record, or *piece*, per column block, holding its distinct shingles in
that range and their counts. This pre-aggregation keeps frequent shingles from causing skew. Each column block
then assigns its shingles a frequency rank and a local id. One extra piece carries the row block's nonzero cells
through both shuffles.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyline.llm.kernels.arrays import (
    binary_runs,
    flatten_bytes,
    flatten_lists,
    list_runs,
    lengths_to_offsets,
    offsets_to_run_ids,
    expand_ranges,
    run_start_mask,
    slice_by_size,
)
from tallyline.llm.kernels.words import shingle_hashes, split_words

# A cell is 16 bits: the low bits hold its row index in the row block, and the top bit marks the start of a column.
ROW_BITS = 15
ROW_MASK = (1 << ROW_BITS) - 1
# Bytes of the hash used as a shingle's key within its column block, which holds a few million shingles.
KEY_BYTES = 6
# A column id packs rank, block and local id from high to low bits, so rare shingles sort first.
NUMBER_BYTES = 3
BLOCK_SHIFT, RANK_SHIFT = 24, 55
RANKS_PER_DOUBLING = 6

# Approximate per-multiplication speedup of a dense product over a sparse one.
DENSE_SPEEDUP = 256
# Maximum number of elements held at once by a dense or sparse product.
STEP_NUMBERS = 4 << 20


def shingle_row_block(slab: pa.RecordBatch, n: int, n_blocks: int) -> pa.Table:
    """Shingle (row, document, text) rows into ASCII-lowercased word ``n``-grams and return the row block's pieces."""
    hashes, offsets = shingle_hashes(split_words(pc.ascii_lower(slab["text"])), n)
    hash_order = np.argsort(hashes)
    hashes = hashes[hash_order]
    is_new_hash = run_start_mask(hashes)
    cells = np.sort(
        (np.cumsum(is_new_hash) - 1) << ROW_BITS
        | offsets_to_run_ids(offsets)[hash_order]
    )
    cells = cells[run_start_mask(cells)]
    keys = hashes[is_new_hash]
    counts = np.minimum(np.bincount(cells >> ROW_BITS), 255).astype(np.uint8)
    cells = (run_start_mask(cells >> ROW_BITS) << ROW_BITS | cells & ROW_MASK).astype(
        np.uint16
    )

    row_block_id = slab["row"][0].as_py()
    blocks = ((keys >> 32) * n_blocks >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(blocks))
    bounds = np.append(starts, [len(keys), len(keys)])
    last_piece_offsets = lengths_to_offsets(np.arange(len(starts) + 1) == len(starts))
    return pa.table(
        {
            "slab": np.full(len(starts) + 1, row_block_id),
            "block": np.append(
                blocks[starts],
                xxhash.xxh32_intdigest(row_block_id.to_bytes(8)) % n_blocks,
            ),
            "shingles": binary_runs(_to_low_bytes(keys, KEY_BYTES), bounds),
            "counts": binary_runs(counts, bounds),
            "cells": binary_runs(cells, last_piece_offsets * len(cells)),
            "documents": list_runs(slab["document"], last_piece_offsets * len(slab)),
        }
    )


def rank_block(pieces: pa.Table) -> pa.Table:
    """Rank the shingles of one column block by document frequency, independent of the order of its pieces.

    ``counts`` is replaced with ranks, which increase with document frequency and are 0 for shingles found in
    only one row. ``shingles`` is replaced with the local ids of the shingles that have a nonzero rank.
    """
    counts, offsets = flatten_bytes(pieces["counts"])
    _, columns = np.unique(
        _from_low_bytes(pieces["shingles"], KEY_BYTES), return_inverse=True
    )
    frequencies = np.bincount(columns, counts)
    # Approximate the logarithm from the exponent and mantissa so that it is deterministic across machines.
    mantissas, exponents = np.frexp(frequencies)
    ranks = np.minimum(
        RANKS_PER_DOUBLING * (exponents + 2 * mantissas - 2), 255
    ).astype(np.uint8)
    local_ids = lengths_to_offsets(ranks > 0)
    if local_ids[-1] >> BLOCK_SHIFT:
        raise ValueError(
            f"a block holds {local_ids[-1]} shared shingles; use smaller blocks"
        )

    ranks = ranks.take(columns)
    shared_ids = binary_runs(
        _to_low_bytes(local_ids.take(columns[ranks > 0]), NUMBER_BYTES),
        lengths_to_offsets(ranks > 0)[offsets],
    )
    replacements = {"shingles": shared_ids, "counts": binary_runs(ranks, offsets)}
    return pa.table(
        {name: replacements.get(name, pieces[name]) for name in pieces.column_names}
    ).cast(pieces.schema)


def assemble_row_block(pieces: pa.Table, threshold: Fraction) -> pa.Table:
    """Assemble a row block's ranked pieces into (row, document, n_shingles, fingerprint, columns, prefix_length).

    ``columns`` lists the shingles a row shares with any other row, rarest first. If there are too few to reach
    the threshold, the list is empty and the fingerprint is null.
    """
    pieces = pieces.sort_by("block")
    documents = pc.list_flatten(pieces["documents"])
    cells = flatten_bytes(pieces["cells"])[0].view(np.uint16)
    ranks, offsets = flatten_bytes(pieces["counts"])
    (shared,) = ranks.nonzero()
    ids = np.zeros(len(ranks), np.int64)
    ids[shared] = (
        ranks[shared].astype(np.int64) << RANK_SHIFT
        | np.repeat(pieces["block"].to_numpy(), np.diff(offsets))[shared] << BLOCK_SHIFT
        | _from_low_bytes(pieces["shingles"], NUMBER_BYTES)
    )

    rows, ids = (cells & ROW_MASK).astype(np.int64), ids.take(
        np.cumsum(cells >> ROW_BITS, dtype=np.int64) - 1
    )
    sizes, shared_sizes = (
        np.bincount(indices, minlength=len(documents))
        for indices in (rows, rows[ids > 0])
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (shared_sizes >= min_overlap)
    keep_mask = is_candidate.take(rows) & (ids > 0)
    ids, offsets = ids[keep_mask][
        np.lexsort((ids[keep_mask], rows[keep_mask]))
    ], lengths_to_offsets(shared_sizes * is_candidate)

    # A row with an unshared shingle has no exact duplicate, so seed its fingerprint with its row id.
    row_ids = pieces["slab"][0].as_py() + np.arange(len(documents))
    seeds = np.where(shared_sizes < sizes, row_ids + 1, 0).tolist()
    fingerprints = [
        xxhash.xxh3_128_digest(ids[start:stop], seed) if stop > start else None
        for (start, stop), seed in zip(pairwise(offsets), seeds)
    ]
    return pa.table(
        {
            "row": row_ids,
            "document": documents,
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "columns": list_runs(ids, offsets),
            "prefix_length": (shared_sizes - min_overlap + 1) * is_candidate,
        }
    )


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two incidence matrices, each given as a list of column ids per row.

    Frequent columns are multiplied as dense panels. The rest are accumulated as sparse outer products.
    """
    (left_ids, left_offsets), (right_ids, right_offsets) = flatten_lists(
        left
    ), flatten_lists(right)
    columns, distinct = pd.factorize(np.concatenate([left_ids, right_ids]))
    coords = (offsets_to_run_ids(left_offsets), columns[: len(left_ids)]), (
        offsets_to_run_ids(right_offsets),
        columns[len(left_ids) :],
    )
    left_counts, right_counts = (
        np.bincount(columns, minlength=len(distinct)) for _, columns in coords
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = left_counts * right_counts * DENSE_SPEEDUP > overlaps.size
    dense = np.flatnonzero(is_dense)
    width = max(STEP_NUMBERS // sum(overlaps.shape), 1)
    for panel in (
        dense[start : start + width] for start in range(0, len(dense), width)
    ):
        # Map columns outside the panel to one dummy column, which is excluded from the product.
        panel_indices = np.full(len(distinct), len(panel))
        panel_indices[panel] = np.arange(len(panel))
        matrices = [
            np.zeros((height, len(panel) + 1), np.float32) for height in overlaps.shape
        ]
        for matrix, (rows, columns) in zip(matrices, coords):
            matrix[rows, panel_indices[columns]] = 1
        overlaps += (matrices[0][:, :-1] @ matrices[1][:, :-1].T).astype(np.int64)

    is_sparse = ~is_dense & (left_counts * right_counts > 0)
    if is_sparse.any():
        left_cells, right_cells = (
            (rows[is_sparse[columns]], columns[is_sparse[columns]])
            for rows, columns in coords
        )
        _add_outer_products(overlaps, left_cells, right_cells, right_counts * is_sparse)
    return overlaps


def _add_outer_products(
    overlaps: np.ndarray, left: tuple, right: tuple, right_counts: np.ndarray
) -> None:
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    right_rows = right_rows[np.argsort(right_columns)]
    column_starts = lengths_to_offsets(right_counts)
    for chunk in slice_by_size(right_counts[left_columns], STEP_NUMBERS):
        starts = column_starts[left_columns[chunk]]
        lengths = right_counts[left_columns[chunk]]
        pairs = (
            np.repeat(left_rows[chunk] * overlaps.shape[1], lengths)
            + right_rows[expand_ranges(starts, lengths)]
        )
        np.add.at(overlaps.reshape(-1), pairs, 1)


def _to_low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _from_low_bytes(values: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        np.pad(flatten_bytes(values)[0].reshape(-1, width), ((0, 0), (0, 8 - width)))
        .view("<i8")
        .ravel()
    )
