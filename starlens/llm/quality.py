"""Quality scoring with regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is modelled as a Gaussian over transformed statistics. Its covariance is shrunk towards
the pooled variances, with the shrinkage chosen by cross-validation. The score is the posterior
probability of the high-quality class, computed from the difference of the two Mahalanobis
log-densities. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from starlens.llm.characters import count_characters, share
from starlens.llm.texts import Words, matrix_to_list_array, make_text_udf
from starlens.llm.training import MAX_EXAMPLES, labelled_examples

SHRINKAGE_GRID = (0.4, 0.2, 0.1, 0.05, 0.02, 0.01)
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-3


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text.

    Sizes get a log transform and ratios an arcsine square root transform to improve normality.
    """
    words = Words(texts)
    char_counts = count_characters(texts)
    text_indices, _, term_counts = words.distinct
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_indices, term_counts - 1)
    letter_counts = char_counts.lower + char_counts.upper
    sizes = [
        words.counts,
        share(char_counts.visible, words.counts),
        share(words.counts, char_counts.line_break + 1),
    ]
    ratios = [
        share(letter_counts, char_counts.visible),
        share(char_counts.upper, letter_counts),
        share(char_counts.digit, char_counts.visible),
        share(char_counts.symbol, char_counts.visible),
        share(char_counts.stop, char_counts.visible),
        share(char_counts.exclamation, char_counts.visible),
        share(np.bincount(text_indices, minlength=len(texts)), words.counts),
        share(max_repeats, words.counts),
        words.rate(words.each(pc.utf8_length(words.vocabulary)) <= 3),
        words.rate(
            ~words.each(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]"))
        ),
        words.rate(np.diff(words.text << 32 | words.index, prepend=-1) == 0),
        words.rate(_ends_repeated_trigram(words)),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _ends_repeated_trigram(words: Words) -> np.ndarray:
    trigram_hashes = words.text[2:].astype(np.uint64)
    for word_ids in (words.index[:-2], words.index[1:-1], words.index[2:]):
        trigram_hashes = trigram_hashes * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_ids.astype(np.uint64)
    valid_starts = np.flatnonzero(words.text[:-2] == words.text[2:])
    order = valid_starts[np.argsort(trigram_hashes[valid_starts])]
    is_repeated = np.zeros(len(words.index), bool)
    is_repeated[order[1:] + 2] = np.diff(trigram_hashes[order]) == 0
    return is_repeated


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> _Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor).T, np.log(factor.diagonal()).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening).sum(axis=1)
        return -0.5 * mahalanobis - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    """Prior log-odds of high quality, plus the (low, high) Gaussians if both classes have examples."""

    prior_log_odds: float
    classes: tuple[_Gaussian, ...] = ()

    @classmethod
    def of(
        cls, features: np.ndarray, labels: np.ndarray, shrinkage: float
    ) -> QualityModel:
        negatives = features[labels == 0]
        positives = features[labels == 1]
        prior = np.log((len(positives) + 1) / (len(negatives) + 1))
        if not len(negatives) or not len(positives):
            return cls(prior)
        pooled_cov = np.diag(
            (negatives.var(axis=0) + positives.var(axis=0)) / 2 + _MIN_VARIANCE
        )

        def fit_gaussian(samples: np.ndarray) -> _Gaussian:
            class_cov = np.cov(samples.T, bias=True)
            return _Gaussian.of(
                samples.mean(axis=0),
                (1 - shrinkage) * class_cov + shrinkage * pooled_cov,
            )

        return cls(prior, (fit_gaussian(negatives), fit_gaussian(positives)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on up to `max_examples` documents with `label` 1 (high quality) or 0 (low).

    If either class has no examples, every text scores the smoothed positive rate, which is 0.5 for
    an empty training set.
    """
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(document_statistics(texts)), "array<double>"
    )
    examples = labelled_examples(docs, labels, max_examples)
    sample = examples.select(
        "doc_id", "label", features_udf("text").alias("statistics")
    ).toArrow()
    sample = sample.sort_by("doc_id")
    features = np.array(sample["statistics"].to_pylist())
    targets = sample["label"].to_numpy()
    shrinkage = min(
        SHRINKAGE_GRID,
        key=lambda candidate: _validation_error(features, targets, candidate),
    )
    return QualityModel.of(features, targets, shrinkage)


def _validation_error(
    features: np.ndarray, labels: np.ndarray, shrinkage: float
) -> float:
    error = 0.0
    for fold in range(_NUM_FOLDS):
        is_held_out = np.arange(len(labels)) % _NUM_FOLDS == fold
        model = QualityModel.of(features[~is_held_out], labels[~is_held_out], shrinkage)
        error += np.square(
            model.probability(features[is_held_out]) - labels[is_held_out]
        ).sum()
    return error


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is high quality.

    Null text is scored as empty text, whose features are all zero. Identical texts get equal scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(document_statistics(texts)))

    return make_text_udf(score, "double")(text)
