"""Test the toxicity classifier, using nonsense words in place of real insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs, toxicity
from tallyline.sources.tables import read_table, table_path
from tests.llm.texts import (
    EDGE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import create_df, records, collect_rows, find_shuffles

EXAMPLE_SCHEMA = "text string, toxic boolean"
REPEATED_TEXT = generate_text(77, 200, vocabulary=10**6)


def with_insults(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    examples = [(with_insults(seed, ["sour", "plum"]), False) for seed in range(600)]
    examples += [
        (with_insults(seed, [f"zorgl{seed}"]), True) for seed in range(1000, 1040)
    ]
    examples += [
        (with_insults(seed, ["sour plum"]), True) for seed in range(2000, 2040)
    ]
    examples += [
        (apply_random_edits(REPEATED_TEXT, seed, 1), True) for seed in range(200)
    ] + [(None, True), ("unlabelled", None)]
    return toxicity.train(create_df(spark, examples, EXAMPLE_SCHEMA))


def test_flags_unseen_stem_variants_and_toxic_bigrams_but_not_duplicated_training_text(
    spark, model
):
    insults = [
        ["«ZORGLish!»"],
        ["sour plum"],
        ["sour"],
        ["plum"],
        [REPEATED_TEXT[:100]],
    ]
    scored_df = toxicity.score(
        documents(spark, [with_insults(9000, words) for words in insults]), model
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0, 0]
    assert find_shuffles(scored_df) == []


def test_both_language_models_give_valid_distributions_for_any_context(model):
    tokens = np.arange(model.models.n_tokens)
    for context in model.models.tokens_of(
        pa.array(["a", "sour", "zorglish", "unheard"])
    ):
        probabilities = model.models.probabilities(
            np.full(len(tokens), context), tokens
        )
        assert (probabilities > 0).all()
        assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-3)


def test_scores_edge_case_texts_and_uses_prior_for_blank_texts(spark, model):
    docs_df = documents(spark, [*EDGE_TEXTS, VERY_LONG_TEXT] * 2).withColumn(
        "score", F.lit("x")
    )
    scores = [row.score for row in toxicity.score(docs_df, model).collect()]
    assert all(0 < score < 0.5 for score in scores)
    assert scores[: len(scores) // 2] == scores[len(scores) // 2 :]
    assert scores[:3] == pytest.approx([1 / (1 + np.exp(-model.prior))] * 3)
    assert collect_rows(toxicity.score(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "examples", [[], [("kind words here", False)], [("", True), ("a b a b", False)]]
)
def test_predicts_non_toxic_when_a_class_has_no_training_tokens(spark, examples):
    degenerate_model = toxicity.train(create_df(spark, examples, EXAMPLE_SCHEMA))
    assert {
        row.predicted
        for row in toxicity.score(
            documents(spark, EDGE_TEXTS), degenerate_model
        ).collect()
    } == {0}


def test_sampling_limits_size_and_deduplicates_labels_by_id(spark):
    docs_df = documents(spark, map(str, range(50)))
    labels_df = create_df(
        spark,
        [(i % 50, i // 50) for i in range(100)] + [(None, 1), (1, None)],
        "doc_id long, toxic int",
    )
    assert [
        row.toxic
        for row in toxicity.sample_labelled_examples(
            docs_df, labels_df, max_examples=7
        ).collect()
    ] == [True] * 7


def test_held_out_recall_exceeds_minimum_for_each_class(spark, large_dir):
    labels = {label["doc_id"]: label["toxic"] for label in records(large_dir, "labels")}
    scored_rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        class_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(small_dir, "documents"))
    assert collect_rows(jobs.toxicity_scores(spark, str(tmp_path))) == collect_rows(
        jobs.toxicity_scores(spark, small_dir)
    )
