"""Bounded, deterministic sampling for model training."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.keys import latest_per_key
from starlens.sources.scratch import materialize

# Maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 20_000

_SAMPLING_HASH_RANGE = 1 << 48
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 5


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate for whether a row's `doc_id` falls in the held-out evaluation fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the `limit` rows with the smallest key hashes, independently of partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLING_HASH_RANGE))
    # Prefilter by hash; otherwise every task would send its own top `limit` rows.
    fraction = min(1.0, (1.2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLING_HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(limit)
    )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES
) -> DataFrame:
    """Return at most `limit` training examples with `doc_id`, `text` and `label`.

    Labels other than 0 and 1, conflicting labels and labels for unknown documents are ignored.
    Each group of near-duplicates contributes one example, so it can't outweigh the other texts.

    Args:
        labels: DataFrame with `doc_id` and `label` columns.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agreed"),
        )
        .filter("agreed")
        .select("doc_id", "label")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", limit))
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        sampled_labels, "doc_id"
    )
    examples = materialize(latest_per_key(texts, ["doc_id"])).rows
    return examples.join(
        F.broadcast(_deduplicate_example_ids(examples)), "doc_id", "left_semi"
    )


def _deduplicate_example_ids(examples: DataFrame) -> DataFrame:
    """Return the example IDs that remain after removing near-duplicates within each label.

    An example is kept if it has the lowest `doc_id` for most of the hashes in its bottom-k sketch.
    """
    starts = f"sequence(1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 1))"
    hashes = f"transform({starts}, i -> xxhash64(slice(words, i, {_SHINGLE_WORDS})))"
    sketch = f"slice(sort_array(array_distinct({hashes})), 1, {_SKETCH_SIZE})"
    return (
        examples.withColumn("words", F.split("text", r"\s+"))
        .selectExpr("doc_id", "label", f"{sketch} AS sketch")
        .selectExpr(
            "doc_id", "label", "size(sketch) AS size", "explode_outer(sketch) AS hash"
        )
        .groupBy("label", "hash")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("min_by(size, doc_id) AS size"))
        .groupBy("doc_id", "size")
        .count()
        .filter("2 * count > size")
        .select("doc_id")
    )


def maximise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    steps: int,
    l2_penalty: float,
) -> np.ndarray:
    """Return weights that maximise an L2-regularised log-likelihood, running Adam from zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights) - l2_penalty * weights
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        weights = weights + 0.4 * (1 - (step - 1) / steps) * direction
    return weights
