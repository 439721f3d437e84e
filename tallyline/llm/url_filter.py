"""Classify URLs with a curated allow/block list, falling back to association rules mined from labelled URLs.

Each URL is represented as a set of tokens: the words of its host, path and query, prefixed with the component name.
FP-growth finds the frequent itemsets among blocked URLs. Those that predict blocking with enough confidence
become rules, and an inverted index narrows down the candidate rules for each URL.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Sequence
from itertools import combinations, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import ascii_lower, sanitize_text, with_struct_fields
from tallyline.llm.workers import ship_package
from tallyline.operators.joins import join_lookup
from tallyline.operators.skew import shuffle_partitions
from tallyline.sources.tables import literal_structs
from tallyline.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Captures a URL's host, path and query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
MAX_RULE_TOKENS = 3
# FP-growth enumerates every subset of a frequent basket, so long baskets are split into blocks of this many items.
BLOCK_ITEMS = 3


class ListedRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """A rule that blocks URLs with all of ``tokens``. ``support`` is blocked matches divided by all labelled URLs."""

    tokens: tuple[str, ...]
    confidence: float
    support: float


class RuleIndex:
    """An inverted index that keys each rule by its rarest token across all rules."""

    def __init__(self, rules: Sequence[MinedRule]):
        token_counts = Counter(token for rule in rules for token in rule.tokens)
        self._rules_of = defaultdict(list)
        for rule in rules:
            self._rules_of[min(rule.tokens, key=token_counts.get)].append(rule)

    def best_match(self, tokens: Iterable[str]) -> MinedRule | None:
        """Return the matching rule with the highest confidence, breaking ties by highest support, then token order."""
        token_set = set(tokens)
        matches = (
            r
            for token in token_set
            for r in self._rules_of.get(token, ())
            if token_set.issuperset(r.tokens)
        )
        return min(
            matches,
            key=lambda rule: (-rule.confidence, -rule.support, rule.tokens),
            default=None,
        )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule], url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules take precedence on equal length. A URL that is null or lacks ``://`` has an empty host and path.
    """
    host, path, _ = _parse_url(url_column)
    parsed = with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))
    by_precedence = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules = literal_structs(by_precedence, "verdict string, host string, path string")

    def matches_url(rule: Column) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    def format_match(rule: Column) -> Column:
        return F.struct(
            F.concat(rule.host, rule.path).alias("rule"), rule.verdict.alias("verdict")
        )

    return with_struct_fields(
        parsed, F.get(F.transform(F.filter(rules, matches_url), format_match), 0)
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    rule_tokens: int = MAX_RULE_TOKENS,
) -> list[MinedRule]:
    """Mine all rules of up to ``rule_tokens`` tokens from (url, verdict) rows, excluding supersets of other rules.

    Each distinct URL counts once, with all its tokens, and is blocked if any of its rows is. Rows with a null
    verdict are ignored. A rule requires at least two URLs, so empty input produces no rules.
    """
    if rule_tokens < 1:
        raise ValueError("rule_tokens must be at least 1")
    by_url = labelled.filter(F.col("verdict").isNotNull()).groupBy("url")
    urls = materialize(by_url.agg(F.max(F.col("verdict") == BLOCK).alias("blocked")))
    n_urls = urls.count()
    min_count = max(math.ceil(min_support * n_urls), 2)
    is_frequent = F.col("hits") >= min_count
    is_confident = F.col("hits") / F.col("uses") >= min_confidence

    postings = urls.select(
        "url", "blocked", F.explode(url_tokens("url")).alias("token")
    )
    # Tokens that occur in exactly the same URLs are interchangeable, and are mined as one item.
    tokens = postings.groupBy("token").agg(
        *_blocked_and_total_counts(), F.bit_xor(F.xxhash64("url")).alias("item")
    )
    frequent_tokens = materialize(tokens.filter(is_frequent))
    counts = frequent_tokens.select(
        F.array("item").alias("combination"), "hits", "uses"
    ).distinct()
    # Prune tokens that already form a rule on their own, since any longer rule would be redundant.
    candidate_tokens = frequent_tokens.filter(~is_confident).select("token", "item")
    if not candidate_tokens.isEmpty():
        counts = counts.union(
            _count_itemsets(
                join_lookup(postings, candidate_tokens, ["token"]),
                min_count,
                rule_tokens,
            )
        )

    itemsets = {
        frozenset(row.combination): row
        for row in counts.filter(is_frequent & is_confident).collect()
    }
    tokens_by_item = dict(
        frequent_tokens.groupBy("item").agg(F.collect_list("token")).collect()
    )
    return sorted(
        MinedRule(
            tuple(sorted(token_combination)), row.hits / row.uses, row.hits / n_urls
        )
        for items, row in itemsets.items()
        if not _has_proper_subset(items, itemsets)
        for token_combination in product(*map(tokens_by_item.get, items))
    )


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
    url_column: str = "url",
) -> DataFrame:
    """Run ``apply_listed_rules``, add the best ``mined_rule`` and its ``confidence``, and fill in every ``verdict``.

    If no listed rule matches, a URL is blocked when it matches a mined rule and allowed otherwise, so null URLs are
    allowed. Rows are classified independently, without a shuffle, and empty input gives empty output.
    """
    ship_package(pages.sparkSession)
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(mined_rules))

    @F.arrow_udf("mined_rule string, confidence double")
    def match(token_lists: pa.Array) -> pa.Array:
        best_rules = map(index.value.best_match, token_lists.to_pylist())
        results = [
            (" ".join(rule.tokens), rule.confidence) if rule else (None, None)
            for rule in best_rules
        ]
        return pa.array(
            results, pa.struct({"mined_rule": pa.string(), "confidence": pa.float64()})
        )

    annotated = with_struct_fields(
        apply_listed_rules(pages, listed_rules, url_column),
        match(url_tokens(url_column)),
    )
    fallback_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return annotated.withColumn("verdict", F.coalesce("verdict", fallback_verdict))


def url_tokens(url_column: str) -> Column:
    """Return the distinct lowercase tokens of a URL, such as ``host:example`` and ``path:news``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_part, ("host", "path", "query"), _parse_url(url_column)))
    )


def _parse_url(url_column: str) -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract(sanitize_text(url_column), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def _blocked_and_total_counts() -> tuple[Column, Column]:
    return F.count_if("blocked").alias("hits"), F.count("*").alias("uses")


def _count_itemsets(postings: DataFrame, min_count: int, rule_tokens: int) -> DataFrame:
    """Count exact ``hits`` and ``uses`` per multi-item ``combination`` that may occur in ``min_count`` blocked URLs.

    FP-growth generates the candidates. It can overcount long URLs, so candidates are recounted with an inverted index.
    """
    by_url = postings.groupBy("url", "blocked").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    baskets = materialize(by_url.drop("url"))
    sub_baskets = materialize(_split_baskets(baskets.filter("blocked"), rule_tokens))
    # Subtract 0.5 because FP-growth rounds its minimum count up.
    miner = FPGrowth(
        minSupport=(min_count - 0.5) / sub_baskets.count(),
        numPartitions=shuffle_partitions(sub_baskets.sparkSession),
    )
    candidates = miner.fit(sub_baskets).freqItemsets.filter(
        F.size("items").between(2, rule_tokens)
    )
    index = materialize(
        candidates.select(
            F.col("items")[0].alias("item"), F.col("items").alias("combination")
        )
    )

    basket_counts = (
        baskets.groupBy("items")
        .agg(*_blocked_and_total_counts())
        .withColumn("item", F.explode("items"))
    )
    matches = join_lookup(basket_counts, index, ["item"]).filter(
        F.size(F.array_except("combination", "items")) == 0
    )
    return matches.groupBy("combination").agg(
        F.sum("hits").alias("hits"), F.sum("uses").alias("uses")
    )


def _split_baskets(baskets: DataFrame, rule_tokens: int) -> DataFrame:
    """Split each basket into blocks and emit one sub-basket per combination of ``rule_tokens`` blocks.

    Any ``rule_tokens`` items of a basket co-occur in at least one sub-basket. Short baskets are unchanged.
    """
    n_blocks = F.greatest(
        F.ceil(F.size("items") / BLOCK_ITEMS).cast("int"), F.lit(rule_tokens)
    )
    block_columns = [f"block{i}" for i in range(rule_tokens)]
    min_block = F.lit(0)
    for i, name in enumerate(block_columns):
        baskets = baskets.withColumn(
            name, F.explode(F.sequence(min_block, n_blocks - rule_tokens + i))
        )
        min_block = F.col(name) + 1
    blocks = [
        F.slice("items", F.col(name) * BLOCK_ITEMS + 1, BLOCK_ITEMS)
        for name in block_columns
    ]
    return baskets.select(F.concat(*blocks).alias("items"))


def _has_proper_subset(
    items: frozenset[int], itemsets: Container[frozenset[int]]
) -> bool:
    return any(
        frozenset(subset) in itemsets
        for size in range(1, len(items))
        for subset in combinations(items, size)
    )
