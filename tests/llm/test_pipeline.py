from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.sources.tables import read_table, table_path
from tests.llm.texts import EDGE_TEXTS, apply_random_edits, generate_text
from tests.support import bag, create_df, records, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, small_dir, out, library_ids):
    encoded_rows = corpus_pipeline.run(spark, small_dir, out).collect()
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, small_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic_ids, clean_ids, deduplicated_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert set(non_toxic_ids) > set(clean_ids) > set(deduplicated_ids) > set(mixed_ids)

    labels = records(small_dir, "labels")
    confusion_matrix = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_ids) for label in labels
    )
    assert (
        confusion_matrix[0, False] <= 0.01 * confusion_matrix[0, True]
        and confusion_matrix[1, True] <= 0.15 * confusion_matrix[1, False]
    )
    assert all(label["quality"] for label in labels if label["doc_id"] in clean_ids)
    assert (
        stage_dfs[1]
        .filter("text LIKE '%All rights reserved.%' OR n_chars <> length(text)")
        .isEmpty()
    )
    texts = dict(collect_rows(stage_dfs[2].select("doc_id", "text")))
    assert (
        len(set(texts.values())) == len(deduplicated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert Counter(row.doc_id for row in encoded_rows) == Counter(mixed_ids)
    assert all(
        row.round_trip and row.ids == library_ids(texts[row.doc_id])
        for row in encoded_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, tiny_dir, name, stage
):
    valid_text = generate_text(1, 200)
    long_text = generate_text(2, 250_000, vocabulary=10**9)
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate(
            [*EDGE_TEXTS, long_text, apply_random_edits(valid_text, 0, 1)]
        )
    ]
    rows += [(None, valid_text, "en", "a", 1)] * 2
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "clean_text", "row", "epoch", "document", "a.b"], F.lit("x")
    )
    docs_df = create_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    result_df = stage(spark, docs_df, tiny_dir)
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    expected_count = {"quality_rules": 4, "near_duplicates": len(rows) - 2}.get(
        name, len(rows)
    )
    ((values, count),) = bag(
        result_df.select(*[f"`{column}`" for column in conflicting_columns])
    ).items()
    assert set(values) == {"x"}
    assert (
        expected_count <= count <= 2 * expected_count
        if name == "source_mix"
        else count == expected_count
    )


def test_empty_corpus_returns_no_rows(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
