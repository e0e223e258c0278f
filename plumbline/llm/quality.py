"""Text quality classification using regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is modelled as a Gaussian over the statistics. High-quality text forms a tight cluster surrounded by
widely dispersed low-quality text, which per-class covariances can capture but a linear decision boundary cannot.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import text as characters
from plumbline.llm.batches import find_run_offsets, map_text_batches
from plumbline.llm.text import TextBatch, find_true_runs, hash_word_ngrams

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "words_starting_with_letter",
    "words_ending_with_letter",
    "lines_ending_in_punctuation",
    "repeated_words",
    "stuttered_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)
# Smoothing term added to each ratio and its complement, so a zero count has the same log-odds at any text length.
_SHARE_FLOOR = 0.01
_VARIANCE_FLOOR = 1e-2


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` feature array of log sizes and log-odds of ratios. Null text is treated as empty."""
    return map_text_batches(text, _compute_statistics, "array<double>")


class Gaussian:
    """The prior and Gaussian density of one class. The Cholesky factor is computed once, at fit time."""

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        self.mean = mean
        self.cholesky = np.linalg.cholesky(covariance)
        self._log_scale = np.log(prior) - np.log(np.diag(self.cholesky)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes.

        The Mahalanobis distance is computed by forward substitution.
        """
        whitened = (features - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] = (
                whitened[row] - (factors[:row, None] * whitened[:row]).sum(axis=0)
            ) / factors[row]
        return self._log_scale - 0.5 * (whitened**2).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low- and high-quality text.

    If either class was missing from the training data, `classes` is empty and every score is `base_rate`.
    """

    classes: tuple[Gaussian, ...]
    base_rate: float

    def score(self, statistics: Column | str) -> Column:
        """Return the posterior probability that a text with these statistics is high quality."""
        if not self.classes:
            return F.lit(self.base_rate)

        @F.arrow_udf("double")
        def posterior(rows: pa.Array) -> pa.Array:
            log_p_low, log_p_high = (
                gaussian.log_density(_to_matrix(rows)) for gaussian in self.classes
            )
            return pa.array(np.exp(-np.logaddexp(0, log_p_low - log_p_high)))

        return posterior(statistics)


def fit_quality(
    examples_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a quality model on all of `examples_df` (statistics, label).

    Label 1 is high quality and 0 is low quality; rows with other or null labels are skipped.

    Tasks emit only aggregated moments. Each class covariance is blended with the pooled covariance by `pooling`,
    then shrunk towards its own diagonal by `shrinkage`, so it is invertible even with very few examples.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("Pooling and shrinkage must lie between 0 and 1.")
    moments = _compute_moments(
        examples_df.filter(F.col("label").isin(0, 1) & F.col("statistics").isNotNull())
    )
    counts = np.array(
        [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    )
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel((), float(priors[1]))

    means = [moments[label][0, 1:] / counts[label] for label in (0, 1)]
    class_covs = [
        moments[label][1:, 1:] / counts[label] - np.outer(means[label], means[label])
        for label in (0, 1)
    ]
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    classes = []
    for prior, mean, class_cov in zip(priors, means, class_covs):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + _VARIANCE_FLOOR
        )
        classes.append(Gaussian(prior, mean, covariance))
    return QualityModel(tuple(classes), float(priors[1]))


def _compute_moments(examples_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, statistics) per label, giving the count, feature sums and cross products."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in filter(len, batches):
            features = np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1)
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                sums[label] = (
                    sums.get(label, 0)
                    + features[labels == label].T @ features[labels == label]
                )
        for label, products in sums.items():
            cells = np.arange(products.size)
            yield pa.record_batch(
                {
                    "label": np.full_like(cells, label),
                    "cell": cells,
                    "value": products.reshape(-1),
                }
            )

    features_df = examples_df.select("statistics", F.col("label").cast("long"))
    partial_sums_df = features_df.mapInArrow(
        aggregate_partition, "label long, cell long, value double"
    )
    flat_moments: dict[int, list[float]] = {}
    for label, _, value in sorted(
        partial_sums_df.groupBy("label", "cell").sum("value").collect()
    ):
        flat_moments.setdefault(label, []).append(value)
    return {
        label: np.reshape(values, (round(len(values) ** 0.5), -1))
        for label, values in flat_moments.items()
    }


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _compute_statistics(texts: list[str]) -> pa.Array:
    batch = TextBatch(texts)
    char_classes = batch.classes()
    char_counts = [
        np.add.reduceat(char_classes == kind, batch.bounds[:-1], dtype=np.int32)
        for kind in range(characters.SPACE)
    ]
    num_visible = sum(char_counts)
    num_letters = char_counts[characters.LOWER] + char_counts[characters.UPPER]

    starts, stops = find_true_runs(char_classes < characters.SPACE)
    hashes = batch.hashes(starts, stops)
    word_offsets = batch.bounds_among(starts)
    num_words = np.diff(word_offsets)
    text_idx = _offsets_to_text_indices(word_offsets)
    num_repeats, max_frequency = _count_repeats(hashes, word_offsets)
    is_consecutive_repeat = np.append(
        False, (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    )[: len(hashes)]
    trigrams, trigram_offsets = hash_word_ngrams(hashes, word_offsets, 3)

    # Words between the same pair of newlines form one line.
    line_word_offsets = find_run_offsets(
        np.searchsorted(np.flatnonzero(char_classes == characters.NEWLINE), starts)
    )
    line_offsets = np.searchsorted(line_word_offsets[:-1], word_offsets)
    num_lines = np.diff(line_offsets)
    is_line_end = np.zeros(len(starts), bool)
    is_line_end[line_word_offsets[1:] - 1] = True
    last_char_classes = char_classes[stops - 1]

    def count_words(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[word_mask], minlength=batch.count)

    features = {
        "log_words": np.log1p(num_words),
        "log_word_length": np.log((num_visible + 5) / (num_words + 1)),
        "log_words_per_line": np.log((num_words + 1) / (num_lines + 1)),
        "upper_case": _log_odds(char_counts[characters.UPPER], num_letters),
        "digits": _log_odds(char_counts[characters.DIGIT], num_visible),
        "punctuation": _log_odds(char_counts[characters.PUNCTUATION], num_visible),
        "symbols": _log_odds(char_counts[characters.SYMBOL], num_visible),
        "words_starting_with_letter": _log_odds(
            count_words(char_classes[starts] <= characters.UPPER), num_words
        ),
        "words_ending_with_letter": _log_odds(
            count_words(last_char_classes <= characters.UPPER), num_words
        ),
        "lines_ending_in_punctuation": _log_odds(
            count_words(is_line_end & (last_char_classes == characters.PUNCTUATION)),
            num_lines,
        ),
        "repeated_words": _log_odds(num_repeats, num_words),
        "stuttered_words": _log_odds(count_words(is_consecutive_repeat), num_words),
        "commonest_word": _log_odds(np.maximum(max_frequency - 1, 0), num_words),
        "repeated_trigrams": _log_odds(
            _count_repeats(trigrams, trigram_offsets)[0], np.diff(trigram_offsets)
        ),
        "repeated_lines": _log_odds(
            _count_repeats(
                np.add.reduceat(hashes, line_word_offsets[:-1]), line_offsets
            )[0],
            num_lines,
        ),
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(STATISTICS), dtype=np.int32),
        matrix.reshape(-1),
    )


def _offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of duplicate items and the frequency of the most common item in each text."""
    # Pack the text index above the hash's leading 43 bits so that a single sort handles all texts.
    keys = np.sort(
        _offsets_to_text_indices(offsets) << 43
        | (hashes >> np.uint64(21)).astype(np.int64)
    )
    run_offsets = find_run_offsets(keys)
    text_idx = keys[run_offsets[:-1]] >> 43
    max_frequency = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_frequency, text_idx, np.diff(run_offsets))
    return (
        np.diff(offsets) - np.bincount(text_idx, minlength=len(max_frequency)),
        max_frequency,
    )


def _log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    ratio = count / np.maximum(total, 1)
    return np.log((ratio + _SHARE_FLOOR) / (1 - ratio + _SHARE_FLOOR))
