"""Feature profiles built from title attributes, and linear models trained on them.

A profile is a list of categorical features, such as "type movie" or "genre Drama", plus runtime and
year. Titles with the same profile are aggregated into one weighted training row. Rare features are
kept: each feature is hashed to two buckets and its weight is the sum of theirs, so a collision in
one bucket does not conflate two features.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 1 << 16

# Weights are rounded so that task completion order doesn't affect predictions.
WEIGHT_DECIMALS = 5

_CATEGORICAL_FEATURES_SQL = """concat(
    array(concat('type ', coalesce(title_type, 'unknown')),
          concat('adult ', coalesce(string(is_adult), 'unknown')),
          IF(runtime_minutes > 0, 'runtime known', 'runtime unknown')),
    transform(sort_array(array_distinct(coalesce(genres, array()))), g -> concat('genre ', g)))"""

_HASH_BUCKETS_SQL = f"""flatten(transform(traits, trait ->
    array(pmod(hash(trait), {NUM_HASH_BUCKETS}), int(pmod(xxhash64(trait), {NUM_HASH_BUCKETS})))))"""

_NUMERIC_FEATURES = {
    "log_hours": "IF(runtime_minutes > 0, ln(runtime_minutes / 60), 0D)",
    "decades_since_2000": "start_year / 10 - 200",
}

PROFILE_COLUMNS = ("traits", *_NUMERIC_FEATURES)


def with_profile(titles: DataFrame) -> DataFrame:
    """Add the `PROFILE_COLUMNS` to source titles that have a start year."""
    numeric_exprs = (f"{sql} AS {name}" for name, sql in _NUMERIC_FEATURES.items())
    return titles.selectExpr(
        "*", f"{_CATEGORICAL_FEATURES_SQL} AS traits", *numeric_exprs
    )


@dataclass(frozen=True)
class ProfileModel:
    """A linear model with an intercept, a weight per hash bucket and a slope per numeric feature."""

    intercept: float
    weights: dict[int, float]
    slopes: dict[str, float]

    @classmethod
    def fit(cls, estimator: Estimator, profiles: DataFrame) -> ProfileModel:
        """Fit a linear MLlib estimator on profiles with `label` and `weight` columns."""
        # Unused buckets would get a weight of 0, so leave them out of training.
        bucket_rows = (
            profiles.selectExpr(f"explode({_HASH_BUCKETS_SQL})").distinct().collect()
        )
        buckets = sorted(bucket for (bucket,) in bucket_rows)
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, buckets)), "slots", "flags"
        )
        assembler = VectorAssembler(
            inputCols=["flags", *_NUMERIC_FEATURES], outputCol="features"
        )
        hashed_df = profiles.selectExpr(
            "*", f"CAST({_HASH_BUCKETS_SQL} AS array<string>) AS slots"
        )
        model = estimator.fit(assembler.transform(vectorizer.transform(hashed_df)))
        coefficients = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        slopes = dict(zip(_NUMERIC_FEATURES, coefficients[len(buckets) :]))
        return cls(
            round(model.intercept, WEIGHT_DECIMALS),
            dict(zip(buckets, coefficients)),
            slopes,
        )

    def score(self) -> Column:
        """Return a column with the linear predictor for each row's profile."""
        weights_json = json.dumps(
            [self.weights.get(bucket, 0) for bucket in range(NUM_HASH_BUCKETS)]
        )
        weights = F.from_json(F.lit(weights_json), "array<double>")
        base_score = sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        return F.aggregate(
            F.expr(_HASH_BUCKETS_SQL),
            base_score,
            lambda acc, bucket: acc + weights[bucket],
        )
