from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.line_quality import QualityRules, clean_lines
from tallyline.sources.tables import read_table
from tests.llm.texts import (
    EDGE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, records, collect_rows, find_shuffles

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
RULES = ("punctuation", "navigation", "boilerplate")
# Synthetic test lines, each mapped to the rules it fails.
LINES = {
    "A whole sentence.": (),
    'She said "stop!" and left': (),
    "これは文です。次の文": (),
    "Wait!! That is one outburst in a longer line.": (),
    "Use a | b to pipe one command into the other.": (),
    "": (),
    "a heading without an end": ("punctuation",),
    "BUY!! NOW!! CHEAP!!": ("punctuation",),
    "win$$$ big### today.": ("punctuation",),
    "Shop. | News. | About us.": ("navigation",),
    "Read more...": ("navigation",),
    "Home » Garden » Tools": ("punctuation", "navigation"),
    "© 2024 Example. All Rights Reserved.": ("boilerplate",),
    "This site uses cookies.": ("boilerplate",),
    f"The court read the privacy policy. {generate_text(5, 40)}": (),
}


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_brute_force(spark, tiny_dir):
    texts = [
        *EDGE_TEXTS,
        *EDGE_TEXTS,
        VERY_LONG_TEXT,
        *[doc["text"] for doc in records(tiny_dir, "documents")],
    ]
    assert collect_rows(
        clean_lines(documents(spark, texts)).select(*BASE_COLUMNS)
    ) == list(map(base_measures, texts))


def test_applies_every_rule_and_removes_failing_lines(spark):
    prefix = generate_text(1, 60)
    suffix = generate_text(2, 60)
    results = clean_lines(
        documents(spark, [f"{prefix}\n{line}\n{suffix}" for line in LINES])
    ).collect()
    for row, (line, failed_rules) in zip(results, LINES.items()):
        assert (
            tuple(rule for rule in RULES if row[f"n_{rule}_lines"]) == failed_rules
        ), line
        assert (row.kept, row.clean_text) == (
            True,
            f"{prefix}\n{suffix}" if failed_rules else row.text,
        )


@pytest.mark.parametrize(("junk", "kept"), [("abc", True), ("abcd", False)])
def test_keeps_document_only_within_lost_share_threshold(spark, junk, kept):
    result = clean_lines(
        documents(spark, [f"Stay on.\n{junk}"]), QualityRules(min_words=1)
    ).first()
    assert (result.lost_share, result.kept) == (len(junk) / (7 + len(junk)), kept)


def test_filter_decisions_agree_with_quality_labels(spark, small_dir):
    labeled_df = jobs.line_quality_report(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    assert (
        labeled_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.98
    )
    assert labeled_df.filter("base_failed AND kept").isEmpty()


def test_preserves_extra_columns_and_evaluates_udf_once_when_filtered(spark):
    docs_df = documents(spark, [None, generate_text(1, 60)]).withColumns(
        {"Kept": F.lit("x"), "a.b": F.lit(1)}
    )
    filtered_df = clean_lines(docs_df).filter("kept")
    assert collect_rows(filtered_df.select("doc_id", "`a.b`")) == [(1, 1)]
    assert (
        get_executed_plan(filtered_df).count("ArrowEvalPython"),
        find_shuffles(filtered_df),
    ) == (1, [])
    assert collect_rows(clean_lines(documents(spark, []))) == []
