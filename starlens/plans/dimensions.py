"""Build the rows of the four dimensions, before surrogate keys are assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.lists import first_items_as_columns
from starlens.functions.periods import century_of, decade_of
from starlens.schemas import source, star
from starlens.schemas.table import Table
from starlens.sources.tables import SourceTables

# A single outlier year can make the date dimension very large.
_YEARS_PER_TASK = 10_000_000


def build_dimension_rows(dimension: Table, sources: SourceTables) -> DataFrame:
    """Build the rows of the given dimension from the source tables."""
    builders = {
        star.DIM_DATE: date_rows,
        star.DIM_PERSON: person_rows,
        star.DIM_ROLE: role_rows,
        star.DIM_TITLE: title_rows,
    }
    return builders[dimension](sources)


def build_date_rows(years: DataFrame) -> DataFrame:
    """Build a `dim_date` row for each year from the min to the max of a single-column DataFrame."""
    [(min_year, max_year)] = (
        years.toDF("year").selectExpr("min(year)", "max(year)").collect()
    )
    start, end = (0, 0) if min_year is None else (min_year, max_year + 1)
    return (
        years.sparkSession.range(
            start, end, numPartitions=(end - start) // _YEARS_PER_TASK + 1
        )
        .selectExpr("int(id) AS date_key", "int(id) AS year")
        .withColumns({"decade": decade_of("year"), "century": century_of("year")})
    )


def date_rows(sources: SourceTables) -> DataFrame:
    """Return date rows covering the full range of title start years."""
    return build_date_rows(sources[source.TITLE_BASICS].select("start_year"))


def person_rows(sources: SourceTables) -> DataFrame:
    """Return people with their first three professions as columns."""
    return sources[source.NAME_BASICS].select(
        F.expr("nconst AS nconstid"),
        "primary_name",
        "birth_year",
        "death_year",
        *first_items_as_columns("primary_profession", "profession"),
    )


def role_rows(sources: SourceTables) -> DataFrame:
    """Return the roles of all credits, including credits with an unknown title or person."""
    return build_role_rows(sources[source.TITLE_PRINCIPALS])


def build_role_rows(credits: DataFrame) -> DataFrame:
    """Return distinct combinations of category, job and character, treating nulls as equal."""
    return credits.selectExpr(
        "category", "job", "characters AS character_name"
    ).distinct()


def title_rows(sources: SourceTables) -> DataFrame:
    """Return titles with their episode details, original language and first three genres."""
    basics = with_genre_columns(sources[source.TITLE_BASICS]).drop("runtime_minutes")
    return build_title_rows(basics, sources[source.EPISODE], sources[source.AKAS])


def build_title_rows(
    basics: DataFrame, episodes: DataFrame, akas: DataFrame
) -> DataFrame:
    """Add episode details and the original language to titles that already have genre columns."""
    return (
        basics.join(episodes, "tconst", "left")
        .join(original_languages(akas), "tconst", "left")
        .withColumnRenamed("tconst", "tconstid")
    )


def with_genre_columns(titles: DataFrame) -> DataFrame:
    """Replace the `genres` array with columns `genre_1` to `genre_3`."""
    return titles.select("*", *first_items_as_columns("genres", "genre")).drop("genres")


def original_languages(akas: DataFrame) -> DataFrame:
    """Return one `title_language` per `tconst`, from its first original title, even if null.

    Some titles have several original-title rows, and joining them all would create duplicates.
    """
    return (
        akas.filter("is_original_title = true")
        .groupBy(F.expr("title_id AS tconst"))
        .agg(F.expr("min_by(language, ordering) AS title_language"))
    )
