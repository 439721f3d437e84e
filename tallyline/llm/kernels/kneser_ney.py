"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, with shared backoff counts.

For class c, word w and history (previous word) h::

    P_c(w | h) = (count_c(h, w) + backoff_mass(h) * P_c(w)) / total_c(h)

``count_c`` is the discounted count, ``backoff_mass`` is the mass that discounting and pruning remove from the
bigrams of h, and P_c(w) is the continuation probability, based on the number of distinct words that precede w.
An out-of-vocabulary word falls back to its longest in-vocabulary prefix.

If estimated independently, the two models would differ mostly by sampling noise. Instead, each count is pooled
over both classes and split by the n-gram's toxicity *log odds ratio*. An n-gram inherits the ratio of its backoff
parent (bigram to word, word to successively shorter prefixes) and deviates only as far as its own counts
support. A rare n-gram is therefore equally likely under both models unless it has a discriminative stem.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.kernels.arrays import Pieces, offsets_to_run_ids

MAX_PREFIX_LENGTH = 8
# Unrelated words share shorter prefixes by chance, so those prefixes keep a log odds ratio of 0.
MIN_STEM_LENGTH = 4
# Level of whole-word tokens. A prefix token's level is its length.
WORD_LEVEL = MAX_PREFIX_LENGTH + 1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the absolute ``discount`` and the significance thresholds for log odds ratios.

    Ratios are clipped to a Wilson interval with z-score ``standard_errors``. Odds within a factor of ``topic_ratio``
    of the class prior odds are attributed to chance differences in the classes' language and topic mix.
    """

    discount: float = 0.75
    standard_errors: float = 2.0
    topic_ratio: float = 3.0


class ClassModels:
    """The two class models, estimated from two tables with ``ordinary`` and ``toxic`` count columns.

    ``tokens`` (level, spelling, followers) holds continuation counts and contains every prefix of each token,
    including the empty prefix. ``followers`` is the total count of bigrams that start with the word. ``bigrams``
    (history, word) holds the bigrams that remain after pruning.
    """

    def __init__(
        self, tokens: pa.Table, bigrams: pa.Table, smoothing: Smoothing = Smoothing()
    ):
        tokens = tokens.sort_by(
            [("level", "ascending"), ("spelling", "ascending")]
        ).combine_chunks()
        self._level_starts = np.searchsorted(
            tokens["level"].to_numpy(), np.arange(WORD_LEVEL + 2)
        )
        self._spellings = tokens["spelling"].chunk(0)
        self.n_tokens = len(tokens)
        self._smoothing = smoothing
        token_log_odds = self._estimate_tokens(_class_counts(tokens))
        self._estimate_bigrams(bigrams, tokens["followers"].to_numpy(), token_log_odds)

    def log_likelihoods(self, words: Pieces) -> np.ndarray:
        """Return each text's natural log-likelihood, with one row for the ordinary model and one for the toxic."""
        tokens = self.tokens_of(words.distinct).take(words.codes)
        # Token 0, the empty prefix, has no bigrams and serves as the history of each text's first word.
        histories = np.append(0, tokens)
        histories[words.offsets] = 0
        log_probs = np.log(self.probabilities(histories[:-1], tokens))
        text_ids = offsets_to_run_ids(words.offsets)
        return np.array(
            [
                np.bincount(text_ids, weights, len(words.offsets) - 1)
                for weights in log_probs.T
            ],
            np.float64,
        )

    def probabilities(self, histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | history), with one column per class."""
        # Unknown bigrams get index -1, which selects the trailing row of zero counts.
        counts = self._bigram_counts.take(
            self._bigrams.get_indexer(histories * self.n_tokens + tokens), axis=0
        )
        counts += self._freed.take(histories)[:, None] * self._backoff.take(
            tokens, axis=0
        )
        return counts / self._totals.take(histories, axis=0)

    def tokens_of(
        self, words: pa.Array, below_level: int = WORD_LEVEL + 1
    ) -> np.ndarray:
        """Map each word to its token id, falling back to its longest in-vocabulary prefix."""
        tokens = np.zeros(len(words), np.int64)
        unmatched = np.arange(len(words))
        for level in range(below_level - 1, 0, -1):
            if level < WORD_LEVEL:
                words = pc.utf8_slice_codeunits(words, 0, level)
            matches = self._find(words, level)
            tokens[unmatched] = matches
            words = words.filter(matches == 0)
            unmatched = unmatched[matches == 0]
        return tokens

    def _find(self, token_strings: pa.Array, level: int) -> np.ndarray:
        start, stop = self._level_starts[level : level + 2]
        return (
            pc.index_in(token_strings, self._spellings[start:stop])
            .fill_null(-int(start))
            .to_numpy()
            + start
        )

    def _estimate_tokens(self, counts: np.ndarray) -> np.ndarray:
        log_odds = np.zeros(len(counts))
        exclusive_counts = counts.sum(axis=1)
        for level in range(1, WORD_LEVEL + 1):
            level_slice = slice(*self._level_starts[level : level + 2])
            parents = self.tokens_of(self._spellings[level_slice], below_level=level)
            if level >= MIN_STEM_LENGTH:
                log_odds[level_slice] = self._proven_leans(
                    counts[level_slice], counts[0], log_odds[parents]
                )
            np.subtract.at(exclusive_counts, parents, counts[level_slice].sum(axis=1))

        discounted = np.maximum(exclusive_counts - self._smoothing.discount, 0)
        uniform_mass = (exclusive_counts.sum() - discounted.sum()) / len(counts)
        class_counts = self._split(discounted + uniform_mass, log_odds, counts[0])
        self._backoff = (class_counts / class_counts.sum(axis=0)).astype(np.float32)
        return log_odds

    def _estimate_bigrams(
        self, bigrams: pa.Table, history_counts: np.ndarray, token_log_odds: np.ndarray
    ) -> None:
        histories, words = (
            self._find(bigrams[name].combine_chunks(), WORD_LEVEL)
            for name in ("history", "word")
        )
        in_vocab = (histories > 0) & (words > 0)
        histories, words, counts = (
            histories[in_vocab],
            words[in_vocab],
            _class_counts(bigrams)[in_vocab],
        )
        discounted = counts.sum(axis=1) - self._smoothing.discount
        class_sizes = counts.sum(axis=0) + 1
        class_counts = self._split(
            discounted,
            self._proven_leans(counts, class_sizes, token_log_odds[words]),
            class_sizes,
        )

        backoff_mass = np.maximum(history_counts, 1) - np.bincount(
            histories, discounted, self.n_tokens
        )
        totals = [
            backoff_mass + np.bincount(histories, weights, self.n_tokens)
            for weights in class_counts.T
        ]
        self._bigrams = pd.Index(histories * self.n_tokens + words)
        self._bigram_counts = np.vstack([class_counts, [0, 0]], dtype=np.float32)
        self._freed, self._totals = backoff_mass.astype(np.float32), np.stack(
            totals, axis=1, dtype=np.float32
        )

    def _proven_leans(
        self, counts: np.ndarray, class_sizes: np.ndarray, parent_log_odds: np.ndarray
    ) -> np.ndarray:
        """Clip the parents' log odds ratios to the Wilson interval of the observed counts."""
        (ordinary, toxic), z = counts.T, self._smoothing.standard_errors
        margin = z * np.sqrt(ordinary * toxic / (ordinary + toxic) + z * z / 4)
        (ordinary_lower, ordinary_upper), (toxic_lower, toxic_upper) = (
            (np.maximum(count + z * z / 2 - margin, 1e-12), count + z * z / 2 + margin)
            for count in (ordinary, toxic)
        )
        prior_odds = class_sizes[1] / class_sizes[0]
        min_odds = toxic_lower / ordinary_upper
        max_odds = toxic_upper / ordinary_lower
        return np.clip(
            parent_log_odds,
            np.log(min_odds / prior_odds),
            np.log(max_odds / prior_odds),
        )

    def _split(
        self, pooled_counts: np.ndarray, log_odds: np.ndarray, class_sizes: np.ndarray
    ) -> np.ndarray:
        """Split pooled counts between the classes, scaling each class to the size of the full corpus.

        Only log odds ratios toward the toxic class are applied. Otherwise a text would score as toxic merely for
        lacking certain ordinary n-grams.
        """
        excess = np.maximum(log_odds - np.log(self._smoothing.topic_ratio), 0)
        rates = np.stack([np.ones(len(log_odds)), np.exp(excess)], axis=1)
        return (
            rates * (pooled_counts * class_sizes.sum() / (rates @ class_sizes))[:, None]
        )


def _class_counts(table: pa.Table) -> np.ndarray:
    return np.stack(
        [table["ordinary"].to_numpy(), table["toxic"].to_numpy()],
        axis=1,
        dtype=np.float64,
    )
