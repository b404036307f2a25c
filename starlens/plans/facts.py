"""Build the rows of the two fact tables by looking up surrogate keys in persisted dimensions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.joins import KeySample, lookup, prefilter_by_keys, split_lookup
from starlens.schemas import source, star
from starlens.schemas.table import Table
from starlens.sources.store import TableView
from starlens.sources.tables import SourceTables

_LOOKUP_ORDER = (star.DIM_ROLE, star.DIM_TITLE, star.DIM_PERSON)


def read_fact_sources(spark: SparkSession, location: str) -> SourceTables:
    """Read the source tables for a job that only needs the title dimension for key lookups.

    Facts only use title keys and years, so episode and language data is omitted. The resulting
    dimension is incomplete and should only be written to a scratch store.
    """
    empty_tables = {
        table: table.empty(spark) for table in (source.EPISODE, source.AKAS)
    }
    return SourceTables.at(spark, location).replacing(empty_tables)


def get_dated_titles(dimensions: TableView) -> DataFrame:
    """Return `tconst`, `title_key` and `date_key` for titles eligible for the ratings fact table."""
    titles = dimensions.read(star.DIM_TITLE)
    title_keys = titles.selectExpr(
        "tconstid AS tconst", "title_key", "start_year AS year"
    )
    date_keys = dimensions.read(star.DIM_DATE).select("year", "date_key")
    return lookup(title_keys, date_keys, "year").drop("year")


def build_rating_facts(ratings: DataFrame, dimensions: TableView) -> DataFrame:
    """Build one fact row per rating whose title is known and has a start year."""
    return star.FACT_RATINGS.conform(
        ratings.join(get_dated_titles(dimensions), "tconst")
    )


def build_credit_facts(
    credits: DataFrame,
    read_dimension: Callable[[Table], DataFrame],
    sample: KeySample | None = None,
) -> DataFrame:
    """Build one fact row per distinct credit whose title, person and role are known.

    Roles are joined first, so their long strings are shuffled at most once, and never for common
    roles. The join is null-safe on all three columns; a concatenated or hashed key could collide.
    Deduplication follows the title join to reuse its partitioning. People are joined last, so that
    each person's credits are stored together and compress well.

    Args:
        read_dimension: Returns the rows of a dimension.
        sample: An existing `sample_join_keys` result for these credits or a superset, if any.
    """
    fact_df = _with_natural_keys(credits)
    sample = sample or sample_join_keys(credits)
    roles, titles, people = (
        read_dimension(t).select(*t.key, t.surrogate) for t in _LOOKUP_ORDER
    )
    fact_df = split_lookup(fact_df, roles, star.DIM_ROLE.key, sample, null_safe=True)
    fact_df = lookup(
        fact_df.drop(*star.DIM_ROLE.key), titles, "tconstid", probe=sample, sized=True
    )
    fact_df = fact_df.distinct().drop("tconstid")
    return star.FACT_CREDITS.conform(
        lookup(fact_df, people, "nconstid", probe=sample, sized=True)
    )


def sample_join_keys(credits: DataFrame) -> KeySample:
    """Return a single sample of credits for detecting skewed role, person and title keys."""
    return KeySample(
        _with_natural_keys(credits), *(table.key for table in _LOOKUP_ORDER)
    )


def prefilter_dimensions(
    credits: DataFrame, tables: TableView
) -> dict[Table, DataFrame]:
    """Return the keys of the three dimensions, prefiltered for a relatively small batch."""
    batch_keys = _with_natural_keys(credits)
    return {
        table: prefilter_by_keys(
            tables.read(table).select(*table.key, table.surrogate),
            batch_keys,
            table.key,
        )
        for table in _LOOKUP_ORDER
    }


def with_title_ids(df: DataFrame, dimensions: TableView) -> DataFrame:
    """Prepend a `tconst` column to a DataFrame that has one row per title key."""
    title_ids = dimensions.read(star.DIM_TITLE).selectExpr(
        "title_key", "tconstid AS tconst"
    )
    return df.join(title_ids, "title_key").select("tconst", *df.columns)


def denormalize_credits(tables: TableView, df: DataFrame | None = None) -> DataFrame:
    """Add natural keys to the credits fact table, or to `df` if given. Roles are joined last."""
    df = tables.read(star.FACT_CREDITS) if df is None else df
    extra_columns = [
        name for name in df.columns if name not in star.FACT_CREDITS.columns
    ]
    sample = KeySample(df, *([key] for key in star.FACT_CREDITS.references))
    for dimension in (star.DIM_PERSON, star.DIM_TITLE, star.DIM_ROLE):
        key, join_fn = dimension.surrogate, (
            split_lookup if dimension is star.DIM_ROLE else lookup
        )
        df = join_fn(
            df, tables.read(dimension).select(key, *dimension.key), [key], probe=sample
        )
    return df.selectExpr(
        "tconstid AS tconst",
        "principal_ordering",
        "nconstid AS nconst",
        *star.DIM_ROLE.key,
        *star.FACT_CREDITS.references,
        *extra_columns,
    )


def _with_natural_keys(credits: DataFrame) -> DataFrame:
    return credits.filter("nconst IS NOT NULL").selectExpr(
        "tconst AS tconstid",
        "nconst AS nconstid",
        "category",
        "job",
        "characters AS character_name",
        "ordering AS principal_ordering",
    )
