"""Compare the Jaccard join and embedding search with brute-force pairwise results."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.embedding_dedup import find_near_duplicate_vectors
from tallyline.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from tallyline.llm.kernels import incidence
from tallyline.portable_sql import read_job_sql
from tests.llm.texts import (
    ASCII_LOWER,
    DOCUMENT_SCHEMA,
    EDGE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, bag, create_df, collect_rows, run_sql, settings

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def shingles(text, n):
    words = split_words((text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_connected_components(adjacency):
    """Return the component ID (lowest reachable index) and degree of each node in an adjacency matrix."""
    adjacency = np.array(adjacency) & ~np.eye(len(adjacency), dtype=bool)
    component_ids = np.arange(len(adjacency))
    while (
        updated_ids := np.where(adjacency, component_ids, component_ids[:, None]).min(
            axis=1
        )
    ).sum() < component_ids.sum():
        component_ids = updated_ids
    return zip(component_ids.tolist(), adjacency.sum(axis=1).tolist())


def make_word_sequence(start, length):
    return " ".join(f"w{i}" for i in range(start, start + length))


@pytest.mark.parametrize(
    ("n", "threshold", "block_rows"), [(3, "0.9", 1024), (5, "0.8", 8), (1, "0.5", 16)]
)
def test_jaccard_join_matches_brute_force(spark, n, threshold, block_rows):
    passage = generate_text(1, 60)
    texts = [
        *EDGE_TEXTS * 2,
        *[
            "ONE",
            "one two",
            "ünï",
            "ÜNÏ",
            VERY_LONG_TEXT,
            apply_random_edits(VERY_LONG_TEXT, 0, 50),
        ],
        *[
            apply_random_edits(generate_text(2, 200), seed, seed % 6)
            for seed in range(70)
        ],
        *[f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100, 150)],
        *[make_word_sequence(4 * step, 100) for step in range(25)],
        *[
            make_word_sequence(1000, overlap + n - 1)
            for overlap in (100, 90, 80, 71, 50, 24)
        ],
    ]
    shingle_sets = [shingles(text, n) for text in texts]
    adjacency = [
        [
            0
            < (n_shared := len(a & b))
            >= Fraction(threshold) * (len(a) + len(b) - n_shared)
            for b in shingle_sets
        ]
        for a in shingle_sets
    ]
    with settings(spark, NO_BROADCAST if block_rows == 8 else {}):
        actual = collect_rows(
            find_similar_documents(
                documents(spark, texts), n, float(threshold), block_rows=block_rows
            )
        )
    assert sorted(actual) == [
        (i, len(shingle_sets[i]), *group)
        for i, group in enumerate(find_connected_components(adjacency))
    ]


def test_duplicate_groups_match_reference_sql(spark, small_dir):
    job = jobs.trigram_duplicate_groups
    assert bag(job(spark, small_dir)) == bag(run_sql(small_dir, read_job_sql(job)))


def test_count_overlaps_sums_dense_and_sparse_columns(monkeypatch):
    monkeypatch.setattr(incidence, "STEP_NUMBERS", 1000)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 400)) < np.geomspace(0.001, 0.9, 400)
        for n_rows in (90, 130)
    )
    index_lists = [
        pa.chunked_array([[np.flatnonzero(row) for row in matrix]])
        for matrix in (left, right)
    ]
    assert np.array_equal(
        incidence.count_overlaps(*index_lists), left.astype(int) @ right.T
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (None, text),
        (7, apply_random_edits(text, 0, 1)),
        (3, text),
        (3, text),
        (3, other_text),
        (4, None),
        (4, None),
        (5, ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["document", "id", "row", "is_first"], F.lit("x")
    )
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns)
    )
    assert bag(deduplicated_df) == Counter(
        (*row, *"xxxx") for row in [(3, text), (3, other_text), (4, None), (5, "")]
    )


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 32))
    vectors = (
        centroids[np.minimum(rng.zipf(1.4, 600), 99)]
        + rng.normal(size=(600, 32)) * 0.06
    )
    vectors[500:], labels = vectors[0], rng.integers(0, 2, 600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    vectors_df = create_df(
        spark, list(zip(range(600), vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(vectors_df, within="label", block_rows=16)
        )
    )
    assert actual == [
        (i, degree, component_id, i == component_id)
        for i, (component_id, degree) in enumerate(find_connected_components(adjacency))
    ]


def test_vector_search_has_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(800):
        cosine = 0.9801 if pair_id % 2 else 0.9799
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        neighbour = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(pair_id, base.tolist(), 0), (pair_id + 1000, neighbour.tolist(), 0)]
    result_df = find_near_duplicate_vectors(create_df(spark, rows, VECTOR_SCHEMA))
    match_rates = dict(
        collect_rows(result_df.groupBy(F.col("vec_id") % 2).avg("n_links"))
    )
    assert match_rates[0] == 0 and match_rates[1] >= 0.97


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        *[(vector, 1) for vector in invalid_vectors],
        *[([1.0, 1.0], None)] * 2,
        ([1.0, 1.0], 2),
        ([1.0, 1.0, 0.0], 1),
    ]
    matched_rows = [
        (50, [1e-300, 1e-300], 1),
        (50, [1e-300, 1e-300], 1),
        (None, [1e300, 1e300], 1),
    ]
    vectors_df = create_df(
        spark,
        [*[(i, *row) for i, row in enumerate(unmatched_rows)], *matched_rows],
        VECTOR_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        vectors_df.withColumns({"row": F.lit("x"), "space": F.lit("x")}), within="label"
    )
    expected = (
        [(i, 0, i, True) for i in range(len(unmatched_rows))]
        + [(50, 2, 50, True)] * 2
        + [(None, 2, 50, False)]
    )
    assert bag(result_df) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_similar_documents(documents(spark, []))) == []
    assert (
        collect_rows(find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)))
        == []
    )
