"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon term densities, term proximity to second-person pronouns, and rates of
uppercase letters, punctuation and obfuscated words. Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.characters import count_characters, share
from starlens.llm.lexicon import Lexicon, Terms, fit_lexicon
from starlens.llm.texts import Words, matrix_to_list_array, make_text_udf
from starlens.llm.training import MAX_EXAMPLES, labelled_examples
from starlens.sources.scratch import checkpoint

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# A term is considered to target the reader if a pronoun is within this many words.
CONTEXT_WINDOW_WORDS = 4
# Densities are the maximum over sliding windows of this many words, so long texts can't dilute abuse.
PASSAGE_WORDS = 400

_NUM_FOLDS = 8
_STRONG_WEIGHT = 0.6
# Isotonic calibration has flat steps. Blending in this fraction of the raw probability breaks ties.
_TIE_BREAK = 0.01


def toxicity_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of dense features per text, using the lexicon weights for that text's fold."""
    words = Words(texts)
    char_counts = count_characters(texts)
    terms = Terms(words.vocabulary)
    weight_index = words.index, folds[words.text]
    word_weights = lexicon.weights(terms.words)[weight_index]
    stem_weights = np.maximum.reduce([lexicon.weights(stems) for stems in terms.stems])[
        weight_index
    ]
    weights = np.maximum(word_weights, stem_weights)
    is_pronoun = words.each(
        pc.is_in(terms.words, pa.array(SECOND_PERSON_PRONOUNS, pa.large_string()))
    )
    # Put the text index in the high bits so that no passage or context window spans two texts.
    positions = words.text << 32 | np.arange(len(weights))
    hits = np.flatnonzero(weights)
    hit_pos = positions[hits]
    passage_words = np.clip(words.counts, 1, PASSAGE_WORDS)
    nearby_pronouns = _sum_between(
        positions[is_pronoun],
        np.ones(is_pronoun.sum()),
        hit_pos - CONTEXT_WINDOW_WORDS,
        hit_pos + CONTEXT_WINDOW_WORDS,
    )

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.text[hits], hit_values)
        return maxima

    def max_density(hit_values: np.ndarray) -> np.ndarray:
        return (
            max_per_text(
                _sum_between(hit_pos, hit_values, hit_pos, hit_pos + PASSAGE_WORDS - 1)
            )
            / passage_words
        )

    abuse_density = max_density(weights[hits] ** 2)
    return np.column_stack(
        [
            abuse_density,
            abuse_density * np.sqrt(passage_words),
            max_density(word_weights[hits]),
            max_density(stem_weights[hits]),
            max_density(weights[hits] >= _STRONG_WEIGHT),
            max_per_text(weights[hits]),
            max_density(nearby_pronouns > 0),
            words.rate(is_pronoun),
            share(char_counts.upper, char_counts.lower + char_counts.upper),
            share(char_counts.exclamation, char_counts.visible),
            share(char_counts.symbol, char_counts.visible),
            words.rate(words.each(terms.disguised)),
        ]
    )


def _sum_between(
    positions: np.ndarray,
    values: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    start, stop = positions.searchsorted([lower_bounds, upper_bounds + 1])
    return (prefix_sums[stop] - prefix_sums[start]).round(6)


def _build_feature_vector(lexicon: Lexicon, fold: Column) -> Column:
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return matrix_to_list_array(toxicity_features(texts, folds.to_numpy(), lexicon))

    return array_to_vector(
        make_text_udf(extract_features, "array<double>")("text", fold)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model components. Only `base_rate` is set if either class had no training examples."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
) -> ToxicityModel:
    """Train on at most `max_examples` documents whose `label` is 1 (toxic) or 0 (clean).

    The trees are fitted on three quarters of each class and calibrated on the rest. If either class
    has no examples, the model always predicts the fraction of toxic examples (0 if there are none).
    """
    examples = labelled_examples(docs, labels, max_examples)
    examples = examples.withColumn("fold", F.expr(f"pmod(hash(doc_id), {_NUM_FOLDS})"))
    lexicon = fit_lexicon(examples, _NUM_FOLDS)
    features = _build_feature_vector(lexicon, F.col("fold")).alias("features")
    # The sample is bounded, so use a single sorted partition to make training deterministic.
    sample = examples.select("doc_id", "label", features).repartition(1)
    row_number = F.expr("row_number() OVER (PARTITION BY label ORDER BY doc_id)")
    sample = checkpoint(sample.withColumn("calibrates", row_number % 4 == 0))
    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        maxBins=128,
        stepSize=0.3,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(sample.filter("NOT calibrates"))
    calibrator = _fit_calibrator(gbt_model, sample.filter("calibrates"))
    return ToxicityModel(base_rate, lexicon, gbt_model, calibrator)


def _fit_calibrator(
    gbt_model: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    points = _with_probability(holdout_df, gbt_model, "features", "raw").select(
        "label", "raw"
    )
    # Anchor the curve at (0, 0) and (1, 1) to keep it well behaved with very few examples.
    endpoints = holdout_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", "double(id)"
    )
    return IsotonicRegression(featuresCol="raw").fit(points.union(endpoints))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability, from 0 to 1, that the whole `text` is toxic.

    All rows and other columns are preserved. A null text is scored as an empty string, whose
    features are all zero. Identical texts get identical scores.
    """
    if model.trees is None:
        return docs.withColumn(output_col, F.lit(model.base_rate))
    features_col, raw_col, calibrated_col = (f"_{uuid4().hex}" for _ in range(3))
    features_df = docs.withColumn(
        features_col, _build_feature_vector(model.lexicon, F.lit(_NUM_FOLDS))
    )
    calibrator = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
    )
    scored_df = calibrator.transform(
        _with_probability(features_df, model.trees, features_col, raw_col)
    )
    score = (1 - _TIE_BREAK) * F.col(calibrated_col) + _TIE_BREAK * F.col(raw_col)
    return scored_df.withColumn(output_col, score).drop(
        features_col, raw_col, calibrated_col
    )


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    score_col = f"_{uuid4().hex}"
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _with_probability(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    gbt_model = (
        gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    )
    scored_df = gbt_model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored_df.withColumn(output_col, vector_to_array(output_col)[1])
