"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic (``ordinary``) text.

Spark counts n-grams in a bounded sample of labelled documents. The models (see ``kernels.kneser_ney``) are built
from the pruned counts and broadcast, so each text is scored in full without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm.columns import sanitize_text, with_struct_fields
from tallyline.llm.kernels.arrays import (
    Pieces,
    binary_runs,
    flatten_bytes,
    list_runs,
    offsets_to_run_ids,
    slice_texts,
)
from tallyline.llm.kernels.kneser_ney import (
    MAX_PREFIX_LENGTH,
    WORD_LEVEL,
    ClassModels,
    Smoothing,
)
from tallyline.llm.kernels.words import HASH_MULTIPLIER, shingle_hashes, split_words
from tallyline.llm.workers import make_text_udf
from tallyline.sources.workspace import materialize

MAX_EXAMPLES = 20_000
# Together these limits cap the broadcast model at about 30 MB.
MAX_TOKENS = 200_000
MAX_BIGRAMS = 500_000
MAX_WORD_LENGTH = 64
MIN_COUNT = 2
# Length normalisation: a long text is scored as if it had this many words at its mean log-likelihood ratio.
REFERENCE_WORDS = 100
# MinHash signature length and shingle size (in words) for detecting near-duplicate examples.
COPY_HASHES, COPY_SHINGLE_WORDS = 4, 5
TRAINING_SLICE_BYTES = 4 << 20

ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ToxicityModel:
    """Prior log odds of toxicity and the per-class models. ``models`` is None if either class had no training words."""

    prior: float
    models: ClassModels | None


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Return (text, toxic) examples for at most ``max_examples`` labelled ids, sampled by a hash of the id.

    Null ids and labels are ignored. An id with multiple labels is toxic if any of them is toxic.
    """
    doc_id = named(id_column).alias("id")
    valid_labels = labels.select(
        doc_id, named(label_column).cast("boolean").alias("toxic")
    ).dropna()
    sampled = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return (
        docs.select(doc_id, named(text_column).alias("text"))
        .join(F.broadcast(sampled), "id")
        .drop("id")
    )


def train(
    examples: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_tokens: int = MAX_TOKENS,
    max_bigrams: int = MAX_BIGRAMS,
) -> ToxicityModel:
    """Fit the models on (text, toxic) examples, keeping the top ``max_tokens`` and ``max_bigrams`` by frequency.

    Exact and near duplicates are filtered, and each bigram counts once per document, so that no single text
    dominates its class. If either class has no words, the model gives every text the same score.
    """
    labelled = examples.where(F.col("toxic").isNotNull())
    texts = _deduplicate_examples(
        labelled.select(
            sanitize_text("text").alias("text"), F.col("toxic").cast("boolean")
        )
    )
    n_toxic, n_ordinary = texts.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    # Asymmetric smoothing makes the prior favour non-toxic when there are no examples.
    prior = float(np.log((n_toxic + 0.5) / (n_ordinary + 1)))

    sums = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    partial_counts = texts.mapInArrow(
        _count_bigrams, "history string, word string, ordinary long, toxic long"
    )
    bigrams = materialize(partial_counts.groupBy("history", "word").agg(*sums))
    tokens = _collect_most_frequent(
        _count_tokens(bigrams), max_tokens, "level", "spelling"
    )
    if not (pc.sum(tokens["ordinary"]).as_py() and pc.sum(tokens["toxic"]).as_py()):
        return ToxicityModel(prior, None)
    return ToxicityModel(
        prior,
        ClassModels(
            tokens,
            _collect_most_frequent(bigrams, max_bigrams, "history", "word"),
            smoothing,
        ),
    )


def score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``log_ratio``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood, per word. A score of 0.5 is the Bayes decision
    boundary. Scores are length-normalised so that long texts do not saturate at 0 or 1. A text that is null or has
    no words gets the prior probability of toxicity. Only the text column is read. Rows are scored independently,
    so duplicates get the same score, and empty input gives empty output.
    """
    spark = docs.sparkSession
    kernel = partial(_score, spark.sparkContext.broadcast(model))
    score_udf = make_text_udf(
        spark, kernel, "score double, predicted int, log_ratio double"
    )
    return with_struct_fields(docs, score_udf(sanitize_text(text_column)))


def _score(model: Broadcast, texts: pa.Array) -> dict:
    words = _tokenize(texts)
    models = model.value.models
    lengths = np.diff(words.offsets)
    ordinary_ll, toxic_ll = (
        models.log_likelihoods(words) if models else np.zeros((2, len(texts)))
    )
    logits = (
        (toxic_ll - ordinary_ll + model.value.prior)
        * REFERENCE_WORDS
        / (REFERENCE_WORDS + lengths)
    )
    scores = np.exp(-np.logaddexp(0, -logits))
    return {
        "score": scores,
        "predicted": scores >= 0.5,
        "log_ratio": (toxic_ll - ordinary_ll) / np.maximum(lengths, 1),
    }


def _tokenize(texts: pa.Array) -> Pieces:
    """Split texts into lowercase alphanumeric words."""
    data, offsets = flatten_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " "))
    )
    cleaned = np.frombuffer(
        data.tobytes().translate(ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    return split_words(
        binary_runs(cleaned, offsets).view(pa.large_string()).cast(pa.string())
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate within each class, keeping the examples that have the lowest id in all their MinHash buckets."""
    distinct = materialize(
        examples.distinct().withColumn("id", F.xxhash64("text", "toxic"))
    )
    min_hashes = make_text_udf(
        examples.sparkSession, _compute_min_hashes, "hashes array<long>"
    )("text").hashes
    buckets = distinct.select("id", "toxic", F.posexplode(min_hashes)).groupBy(
        "toxic", "pos", "col"
    )
    canonical_ids = (
        buckets.agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
        .where(F.col("count") == COPY_HASHES)
    )
    return distinct.join(materialize(canonical_ids), "id", "left_semi").select(
        "text", "toxic"
    )


def _compute_min_hashes(texts: pa.Array) -> dict:
    hashes, offsets = shingle_hashes(split_words(texts), COPY_SHINGLE_WORDS)
    signatures = np.full((COPY_HASHES, len(texts)), np.iinfo(np.int64).max)
    for min_hashes in signatures:
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER
        np.minimum.at(min_hashes, offsets_to_run_ids(offsets), hashes.view(np.int64))
    return {
        "hashes": list_runs(
            signatures.T.ravel(), COPY_HASHES * np.arange(len(texts) + 1)
        )
    }


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class bigram document frequencies for each slice of examples."""
    for examples in (
        batch[part]
        for batch in batches
        for part in slice_texts(batch["text"], TRAINING_SLICE_BYTES)
    ):
        words = _tokenize(examples["text"])
        doc_indices = offsets_to_run_ids(words.offsets)
        codes = words.codes.astype(np.int64)
        starts = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
        bigram_ids, bigrams = pd.factorize(
            codes[starts] * len(words.distinct) + codes[starts + 1]
        )
        bigram_ids, doc_indices = np.divmod(
            pd.unique(bigram_ids * len(examples) + doc_indices[starts]), len(examples)
        )
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        word_columns = (
            words.distinct.take(word_codes)
            for word_codes in np.divmod(bigrams, len(words.distinct))
        )
        counts = (
            np.bincount(bigram_ids[class_mask], minlength=len(bigrams))
            for class_mask in (~is_toxic, is_toxic)
        )
        yield pa.record_batch(
            [*word_columns, *counts], ["history", "word", "ordinary", "toxic"]
        )


def _count_tokens(bigrams: DataFrame) -> DataFrame:
    """Compute continuation counts and follower counts for each word and word prefix."""
    count_columns = "ordinary", "toxic", "followers"
    sums = [F.sum(name).alias(name) for name in count_columns]
    presence_flags = [(F.col(name) > 0).cast("long") for name in ("ordinary", "toxic")]
    as_word = bigrams.select("word", *presence_flags, F.lit(0)).toDF(
        "word", *count_columns
    )
    as_history = bigrams.select(
        "history", F.lit(0), F.lit(0), F.col("ordinary") + F.col("toxic")
    )
    words = as_word.union(as_history).groupBy("word").agg(*sums)

    level, word = F.col("level"), F.col("word")
    levels = F.array_append(
        F.sequence(F.lit(0), F.least(F.length(word), F.lit(MAX_PREFIX_LENGTH))),
        WORD_LEVEL,
    )
    spelling = (
        F.when(level == WORD_LEVEL, word)
        .otherwise(F.left(word, level))
        .alias("spelling")
    )
    tokens = (
        words.withColumn("level", F.explode(levels))
        .groupBy("level", spelling)
        .agg(*sums)
    )
    return tokens.where(F.length("spelling") <= MAX_WORD_LENGTH)


def _collect_most_frequent(
    counts: DataFrame, limit: int, *tie_breakers: str
) -> pa.Table:
    total = F.col("ordinary") + F.col("toxic")
    return (
        counts.where(total >= MIN_COUNT)
        .orderBy(total.desc(), *tie_breakers)
        .limit(limit)
        .toArrow()
    )
