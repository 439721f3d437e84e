"""Line-level quality filtering: remove lines that fail the rules and reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyline.llm.columns import sanitize_text, with_struct_fields
from tallyline.llm.kernels.arrays import (
    Pieces,
    list_runs,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
)
from tallyline.llm.kernels.words import split_words
from tallyline.llm.workers import make_text_udf

# RE2 patterns for symbols, repeated punctuation, sentence endings and menu separators.
SYMBOL = r"[#*$%&|<>]"
REPEATED_PUNCTUATION = r"[!?#*$%&<>=~^_]{2}"
SENTENCE_END = r"""[.!?:;…؟।]["')\]»”’]*$|[。！？]"""
MENU_SEPARATOR = r"\||^[>»›•·/→]$"

# Patterns for navigation-only lines, and for phrases found in legal notices and other boilerplate.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "home",
    "log (in|out)",
    "(main )?menu",
    "(next|previous) (page|post|article)",
    "read more",
    "share( this)?",
    "sign (in|out|up)",
    "skip to (main )?(content|navigation)",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    r"(copyright|©)( \(c\)| ©)? ?\d{4}",
    "(accept|uses?( of)?) cookies",
    "(cookie|privacy) policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "(released|distributed) under the .*licen[cs]e",
    "subscribe to our newsletter",
    "terms (of use|of service|and conditions)",
)

RESULT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double, "
    "clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A line fails the *punctuation* rule if none of its words ends a sentence, or if at least two of its words, and
    more than ``max_marked_share`` of them, contain repeated punctuation such as ``!!``. It fails the *navigation*
    rule if at least two of its words, and more than ``max_separator_share`` of them, are separators, or if it
    matches one of ``navigation_lines``. It fails the *boilerplate* rule if it contains one of
    ``boilerplate_phrases`` and has at most ``max_notice_words`` words.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is also rejected if its failed lines account for
    more than ``max_lost_share`` of the characters in its words.
    """

    max_marked_share: float = 0.2
    max_separator_share: float = 0.15
    max_notice_words: int = 40
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document, without a shuffle.

    These metrics are computed on the full original text: ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words in repeated trigrams. The output also includes ``base_failed``, the number of lines that fail each rule,
    and ``lost_share``. Lines are split on line feeds, and blank lines are never removed.

    Null text is treated as empty: all its metrics are 0, and it is rejected for having too few words. Rows are
    evaluated independently, so duplicate rows get the same result, and empty input produces empty output.
    """
    quality_udf = make_text_udf(
        docs.sparkSession, partial(_evaluate_quality, rules), RESULT_FIELDS
    )
    return with_struct_fields(docs, quality_udf(sanitize_text(text_column)))


def _evaluate_quality(rules: QualityRules, texts: pa.Array) -> dict:
    split = pc.split_pattern(texts, "\n")
    lines = split.values
    offsets = split.offsets.to_numpy()
    words = split_words(lines)
    line_words = np.diff(words.offsets)
    line_chars = _sum_per_line(words, pc.utf8_length(words.distinct).to_numpy())
    failures = {
        name: failed & (line_words > 0)
        for name, failed in _find_line_failures(rules, lines, words).items()
    }
    is_removed = np.any(list(failures.values()), axis=0)

    n_words = run_sums(line_words, offsets)
    word_chars = run_sums(line_chars, offsets)
    n_repeat_words = _count_repeated_trigram_words(words.codes, words.offsets[offsets])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = run_sums(line_chars * is_removed, offsets) / np.maximum(word_chars, 1)
    line_symbols = _sum_per_line(
        words, pc.count_substring_regex(words.distinct, SYMBOL).to_numpy()
    )
    is_duplicate = pd.Index(
        offsets_to_run_ids(offsets) * len(lines) + Pieces.of(lines, offsets).codes
    ).duplicated()
    retained_lines = list_runs(
        lines.filter(~is_removed), lengths_to_offsets(~is_removed)[offsets]
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": run_sums(line_symbols, offsets),
        "n_dup_lines": run_sums(is_duplicate & (line_words > 0), offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        **{
            f"n_{name}_lines": run_sums(failed, offsets)
            for name, failed in failures.items()
        },
        "lost_share": lost_share,
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    }


def _find_line_failures(
    rules: QualityRules, lines: pa.Array, words: Pieces
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule."""
    line_words = np.diff(words.offsets)
    short_indices = np.flatnonzero(line_words <= rules.max_notice_words)
    short_lines = lines.take(short_indices)

    def count_matches(pattern: str) -> np.ndarray:
        return _sum_per_line(words, _matches(words.distinct, pattern))

    def exceeds_share(pattern: str, max_share: float) -> np.ndarray:
        return count_matches(pattern) > np.maximum(max_share * line_words, 1)

    def matches_any_phrase(template: str, phrases: tuple[str, ...]) -> np.ndarray:
        is_match = np.zeros(len(lines), bool)
        if phrases:
            is_match[short_indices] = _matches(
                short_lines, template.format("|".join(phrases))
            )
        return is_match

    is_menu = exceeds_share(MENU_SEPARATOR, rules.max_separator_share)
    return {
        "punctuation": (count_matches(SENTENCE_END) == 0)
        | exceeds_share(REPEATED_PUNCTUATION, rules.max_marked_share),
        "navigation": is_menu
        | matches_any_phrase(r"(?i)^\PL*({})\PL*$", rules.navigation_lines),
        "boilerplate": matches_any_phrase(
            r"(?i)(^|\PL)({})", rules.boilerplate_phrases
        ),
    }


def _count_repeated_trigram_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by a trigram that repeats within each text. Trigrams are compared exactly."""
    text_ids = offsets_to_run_ids(offsets)
    vocab_size = codes.max(initial=0) + 1
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams, _ = pd.factorize(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    trigrams, _ = pd.factorize(bigrams * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return run_sums(is_covered, offsets)


def _sum_per_line(words: Pieces, distinct_word_values: np.ndarray) -> np.ndarray:
    return run_sums(distinct_word_values.take(words.codes), words.offsets)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
