"""Predict the rating and popularity of new titles from their own attributes.

Models are trained on titles that start before a cutoff year and evaluated on the later ones, whose
ratings and votes are held out from training.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.models.profiles import PROFILE_COLUMNS, ProfileModel, with_profile
from starlens.reports.catalogue import MIN_VOTES
from starlens.schemas import source
from starlens.sources.scratch import materialize
from starlens.sources.tables import SourceTables

log = logging.getLogger(__name__)

FIRST_NEW_YEAR = 2020
LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
RIDGE_PENALTY = 0.01


class RatingForecast(NamedTuple):
    """Predictions, with their RMSE on rated titles and the RMSE of a mean-rating baseline."""

    titles: DataFrame
    rmse: float | None
    baseline_rmse: float | None


class PopularityForecast(NamedTuple):
    """Predictions, with their area under the ROC curve if both classes are present."""

    titles: DataFrame
    area_under_roc: float | None


def predict_ratings(
    sources: SourceTables, first_new_year: int = FIRST_NEW_YEAR
) -> RatingForecast:
    """Compute a `predicted_rating` for each new title, rated or not, using ridge regression."""
    train_df, test_df = _train_test_split(sources, first_new_year)
    profiles, num_profiles = materialize(
        train_df.filter("average_rating IS NOT NULL")
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("avg(int(average_rating * 10)) / 10 AS label"),
        )
    )
    if num_profiles:
        [[mean]] = profiles.selectExpr("sum(weight * label) / sum(weight)").collect()
        estimator = LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY)
        prediction = ProfileModel.fit(estimator, profiles).score()
    else:
        mean = (LOWEST_RATING + HIGHEST_RATING) / 2
        prediction = F.lit(mean)

    clipped_rating = f"greatest({LOWEST_RATING}D, least({HIGHEST_RATING}D, guess))"
    titles = materialize(
        test_df.withColumn("guess", prediction).selectExpr(
            "tconst",
            "average_rating AS actual_rating",
            f"{clipped_rating} AS predicted_rating",
        )
    ).rows
    rmse_exprs = (
        f"sqrt(avg(pow(actual_rating - {x}, 2)))"
        for x in ("predicted_rating", f"{mean}D")
    )
    forecast = RatingForecast(titles, *titles.selectExpr(*rmse_exprs).first())
    log.info("Error on new rated titles: %s; of guessing the mean: %s", *forecast[1:])
    return forecast


def predict_popularity(
    sources: SourceTables,
    first_new_year: int = FIRST_NEW_YEAR,
    min_votes: int = MIN_VOTES,
) -> PopularityForecast:
    """Predict each new title's `probability` of exceeding `min_votes` using logistic regression."""
    train_df, test_df = _train_test_split(sources, first_new_year)
    is_popular = F.coalesce(F.col("num_votes") > min_votes, F.lit(False))
    label = is_popular.cast("double").alias("label")
    profiles = materialize(
        train_df.groupBy(*PROFILE_COLUMNS, label).agg(F.expr("count(*) AS weight"))
    ).rows
    [(min_label, max_label)] = profiles.selectExpr("min(label)", "max(label)").collect()
    if min_label != max_label:
        estimator = LogisticRegression(
            weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
        )
        prediction = 1 / (1 + F.exp(-ProfileModel.fit(estimator, profiles).score()))
    else:
        prediction = F.lit(0.5 if min_label is None else min_label)

    probability = prediction.alias("probability")
    titles = materialize(
        test_df.select("tconst", is_popular.alias("popular"), probability)
    ).rows
    forecast = PopularityForecast(titles, _area_under_roc(titles))
    log.info("Area under the ROC curve on new titles: %s", forecast.area_under_roc)
    return forecast


def _train_test_split(
    sources: SourceTables, first_new_year: int
) -> tuple[DataFrame, DataFrame]:
    titles = sources[source.TITLE_BASICS].join(
        sources[source.RATINGS], "tconst", "left"
    )
    is_new = F.col("start_year") >= first_new_year
    return with_profile(titles.filter(~is_new)), with_profile(titles.filter(is_new))


def _area_under_roc(titles: DataFrame) -> float | None:
    """Return the ROC AUC, with ties counting as half, or None unless both classes are present."""
    scored_df = titles.selectExpr(
        "probability AS rawPrediction", "double(popular) AS label"
    )
    if scored_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored_df)
