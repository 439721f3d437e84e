from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.mixing import Mix, weights_by_name
from tests.llm.texts import EDGE_TEXTS, VERY_LONG_TEXT, split_words
from tests.support import (
    NO_BROADCAST,
    bag,
    create_df,
    records,
    collect_rows,
    settings,
    find_shuffles,
)

SCHEMA = "doc_id long, text string, source string"


def allocate_by_water_filling(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        shares = {source: level * weight for source, weight in uncapped.items()}
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_standard_mix(report, docs):
    sizes = defaultdict(list)
    for _, text, source in docs:
        sizes[source].append(len(split_words(text)))
    totals = {
        source: sum(sizes[source])
        for source in sorted(sizes, key=lambda name: (name is None, name))
    }
    targets = allocate_by_water_filling(
        totals,
        dict(zip(totals, cycle([3, 1, 2]))),
        Fraction(3, 2) * sum(totals.values()),
        2,
    )
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (d[0], len(split_words(d[1]))) for d in docs
    )
    for row in report:
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= max(sizes[source]) / 2
        )


def test_each_source_is_within_half_a_document_of_its_target(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in records(small_dir, "documents")
    ]
    assert_standard_mix(jobs.source_mix_report(spark, small_dir).collect(), docs)


def test_edge_case_mix_is_independent_of_partitioning(spark):
    docs = [
        (i, text, source)
        for i, text in enumerate(EDGE_TEXTS)
        for source in (None, "", "é", "Z", "😀")
    ]
    docs += [(None, VERY_LONG_TEXT, "long"), (1, None, "silent"), (1, None, "silent")]
    docs += [(i, "few words " * (i % 7), "hot") for i in range(20_000)]
    docs_df = create_df(spark, docs, SCHEMA).withColumns(
        dict.fromkeys(["mix_key", "size", "epoch"], F.lit("x"))
    )
    mix = jobs.build_standard_mix(docs_df)
    report = mix.report().collect()
    assert_standard_mix(report, docs)
    assert find_shuffles(mix.documents()) == []
    with settings(spark, NO_BROADCAST):
        mixed = bag(
            jobs.build_standard_mix(docs_df.repartition(3)).documents().drop("text")
        )
    assert mixed == Counter(
        (row.doc_id, row.source, "x", "x", epoch)
        for row in report
        for epoch in range(row.copies)
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.15, [18, 9, 3, 0]),
        (0.5, [25, 50, 25, 0]),
        (9, [25, 50, 175, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_weight_until_no_cap_is_exceeded(spark, budget, targets):
    sources = ["a"] * 10 + ["b"] * 20 + [None] * 70 + ["unlisted"] * 100
    docs_df = create_df(
        spark, [(i, "word", source) for i, source in enumerate(sources)], SCHEMA
    )
    mix = Mix(
        docs_df, weights_by_name({"a": 6, "b": 3, None: 1}), budget, max_epochs=2.5
    )
    expected = dict(zip(["a", "b", None, "unlisted"], targets))
    assert dict(
        collect_rows(mix.sources().select("source", "target"))
    ) == pytest.approx(expected)
    assert Counter(row.source for row in mix.documents().collect()) == +Counter(
        expected
    )


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.build_standard_mix(create_df(spark, [], SCHEMA))
    assert collect_rows(mix.report()) == collect_rows(mix.documents()) == []
