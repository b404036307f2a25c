"""Entry points that run each model on a directory of tables. Forecasts log evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from starlens.models import careers, prediction, regression
from starlens.reports.catalogue import open_catalogue
from starlens.sources.tables import SourceTables


def movie_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS coefficients of movie rating on year, runtime, votes and the adult flag."""
    return regression.movie_rating_regression(SourceTables.at(spark, data_dir))


def predict_title_ratings(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the actual and predicted rating of every new title."""
    return prediction.predict_ratings(
        SourceTables.at(spark, data_dir), **parameters
    ).titles


def predict_popular_titles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return whether each new title exceeds the vote threshold, with the predicted probability."""
    return prediction.predict_popularity(
        SourceTables.at(spark, data_dir), **parameters
    ).titles


def career_segments(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the career segment of every credited person."""
    return careers.career_segments(open_catalogue(spark, data_dir), **parameters)
