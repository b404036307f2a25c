"""Entry points that run a load job on a staged table directory and return its output or a summary.

Tables are written to the store at `output_dir`, or to a new one under the checkpoint directory. Jobs
that modify a warehouse first build the tables they depend on, so every call is self-contained.
To run them against an existing warehouse, use the job's own module or the CLI.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import (
    backfill,
    bridges,
    facts,
    history,
    imports,
    refresh,
    source_tables,
    warehouse,
)
from starlens.schemas import source, staged, star
from starlens.schemas.table import Table
from starlens.sources.dumps import Delivery
from starlens.sources.scratch import scratch_location
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables, read_table

_RATING_DIMENSIONS = tuple(star.FACT_RATINGS.references.values())
_CREDIT_DIMENSIONS = tuple(star.FACT_CREDITS.references.values())


def import_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seven dumps and reconcile their line counts."""
    return imports.import_dumps(
        Delivery.from_table(spark, data_dir), TableStore(spark, output_dir)
    )


def import_files_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each dump file atomically and return its import status."""
    delivery = Delivery.from_table(spark, data_dir)
    return imports.import_files_atomically(delivery, TableStore(spark, output_dir))


def rejected_dump_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return them with their location and rejection reason."""
    delivery = Delivery.from_table(spark, data_dir)
    return imports.quarantine(delivery, TableStore(spark, output_dir)).drop("dataset")


def load_title_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the titles dump into its staged table."""
    return _load_dump(spark, data_dir, output_dir, "title_basics")


def load_principals_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the credits dump into its staged table."""
    return _load_dump(spark, data_dir, output_dir, "title_principals")


def load_akas_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the alternative titles dump into its staged table."""
    return _load_dump(spark, data_dir, output_dir, "akas")


def load_ratings_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings dump using the warehouse's column names."""
    return _load_dump(spark, data_dir, output_dir, "ratings", source.RATINGS)


def prepare_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the seven staged tables to source tables and return a summary of each."""
    sources = SourceTables.at(spark, data_dir)
    return source_tables.prepare_source_tables(sources, TableStore(spark, output_dir))


def normalize_crew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each title's directors and writers as arrays."""
    return _normalize(spark, data_dir, output_dir, source.CREW)


def normalize_name_basics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write people with their professions and known-for titles as arrays."""
    return _normalize(spark, data_dir, output_dir, source.NAME_BASICS)


def normalize_title_basics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write titles with their genres as an array."""
    return _normalize(spark, data_dir, output_dir, source.TITLE_BASICS)


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema, warn about oversized strings and return per-table control totals."""
    store = TableStore(spark, output_dir)
    warehouse.rebuild(SourceTables.at(spark, data_dir), store)
    warehouse.warn_of_long_values(store)
    return warehouse.compute_control_totals(store)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension as a contiguous range of years."""
    return _build_dimension(spark, data_dir, star.DIM_DATE)


def build_dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person dimension."""
    return _build_dimension(spark, data_dir, star.DIM_PERSON)


def build_dim_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the role dimension."""
    return _build_dimension(spark, data_dir, star.DIM_ROLE)


def build_dim_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title dimension."""
    return _build_dimension(spark, data_dir, star.DIM_TITLE)


def build_fact_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings fact table and return it with title IDs."""
    store = _build_fact(spark, data_dir, star.FACT_RATINGS)
    return facts.with_title_ids(store.read(star.FACT_RATINGS), store)


def build_fact_title_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credits fact table and return it with natural keys."""
    store = _build_fact(spark, data_dir, star.FACT_CREDITS)
    return facts.denormalize_credits(store)


def append_complete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the complete ratings to an empty fact table and return a summary by year."""
    sources = facts.read_fact_sources(spark, data_dir)
    store = warehouse.build_scratch_star(spark, sources, _RATING_DIMENSIONS)
    refresh.append_complete_ratings(sources[source.RATINGS], store)
    return refresh.ratings_per_year(store)


def backfill_late_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill credits whose title or person arrives in the later delivery."""
    sources = facts.read_fact_sources(spark, data_dir)
    store = warehouse.build_scratch_star(
        spark, sources, [*_CREDIT_DIMENSIONS, star.FACT_CREDITS]
    )
    return backfill.backfill_credits(
        sources, Delivery.from_table(spark, data_dir), store
    )


def build_bridge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five bridge tables and return their rows with natural keys."""
    sources = facts.read_fact_sources(spark, data_dir)
    store = warehouse.build_scratch_star(
        spark, sources, [star.DIM_PERSON, star.DIM_TITLE]
    )
    bridges.build_bridges(sources, store)
    return bridges.denormalize_bridges(store)


def build_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's rating validity periods and return them with title IDs."""
    sources = facts.read_fact_sources(spark, data_dir)
    store = warehouse.build_scratch_star(spark, sources, _RATING_DIMENSIONS)
    updates = read_table(spark, data_dir, staged.RATING_UPDATES)
    history.build_history(sources[source.RATINGS], updates, store)
    return history.denormalize_history(store)


def _read_incremental_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    landing_tables = staged.DUMP_LINES, staged.NEXT_DUMP_LINES
    return [Delivery.from_table(spark, data_dir, table) for table in landing_tables]


def _load_dump(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: str,
    source_table: Table | None = None,
) -> DataFrame:
    store = TableStore(spark, output_dir)
    imports.load_dump(
        Delivery.from_table(spark, data_dir), dataset, store, source_table
    )
    return store.read(source_table or staged.DATASETS[dataset])


def _normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    sources = SourceTables.at(spark, data_dir)
    return source_tables.normalize(sources, table, TableStore(spark, output_dir))


def _build_dimension(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    store = TableStore(spark)
    warehouse.rebuild(SourceTables.at(spark, data_dir), store, [dimension])
    return store.read(dimension)


def _build_fact(spark: SparkSession, data_dir: str, fact: Table) -> TableStore:
    sources = facts.read_fact_sources(spark, data_dir)
    store = warehouse.build_scratch_star(spark, sources, list(fact.references.values()))
    warehouse.resume(sources, store, [fact])
    return store
