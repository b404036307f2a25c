"""Reports on regional title names, read from source tables because the star schema omits them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.ratings import mean_rating
from starlens.operators.joins import lookup
from starlens.schemas import source
from starlens.sources.tables import SourceTables


def regional_catalogue(sources: SourceTables) -> DataFrame:
    """Return the listed, renamed and rated title counts and the mean rating for each region."""
    regional_names = (
        sources[source.AKAS]
        .filter("region IS NOT NULL")
        .selectExpr("title_id AS tconst", "region", "title")
    )
    titles = (
        sources[source.TITLE_BASICS]
        .join(sources[source.RATINGS], "tconst", "left")
        .selectExpr(
            "tconst",
            "primary_title",
            "nvl2(start_year, average_rating, NULL) AS rating",
        )
    )
    return (
        lookup(regional_names, titles, "tconst")
        .groupBy("region", "tconst", "rating")
        .agg(F.expr("bool_or(title != primary_title) AS renamed"))
        .groupBy("region")
        .agg(
            F.expr("count(*) AS titles"),
            F.expr("count_if(renamed) AS renamed_titles"),
            F.expr("count(rating) AS rated_titles"),
            mean_rating("rating").alias("mean_rating"),
        )
    )
