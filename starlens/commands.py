"""CLI commands.

Each takes the session, then its paths, then keyword-only options. The CLI prints the return value.
"""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import (
    bridges,
    deliveries,
    exchange,
    history,
    imports,
    layout,
    lenient,
    refresh,
    source_tables,
    warehouse,
)
from starlens.registry import QUERIES
from starlens.reports import lookups, publishing
from starlens.reports.catalogue import WarehouseCatalogue
from starlens.schemas import source, staged, star
from starlens.sources.dumps import Delivery
from starlens.sources.jdbc import Database
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables, read_table
from starlens.streaming import ingest, ratings
from starlens.streaming.batches import read_parquet_stream, await_all


def import_dumps(spark: SparkSession, dumps_dir: str, staged_dir: str) -> DataFrame:
    """Overwrite the staged tables from a dump directory, quarantining invalid lines."""
    delivery = Delivery.from_folder(spark, dumps_dir)
    return imports.import_dumps(delivery, TableStore(spark, staged_dir))


def import_files(spark: SparkSession, dumps_dir: str, staged_dir: str) -> DataFrame:
    """Atomically append each new dump file to the staged tables."""
    delivery = Delivery.from_folder(spark, dumps_dir)
    return imports.import_files_atomically(delivery, TableStore(spark, staged_dir))


def load_dump(
    spark: SparkSession, dataset: str, dumps_dir: str, staged_dir: str
) -> None:
    """Overwrite one staged table from its dump files."""
    delivery = Delivery.from_folder(spark, dumps_dir)
    imports.load_dump(delivery, dataset, TableStore(spark, staged_dir))


def quarantine(spark: SparkSession, dumps_dir: str, output_dir: str) -> DataFrame:
    """Quarantine the lines in a dump directory that can't be loaded."""
    return imports.quarantine(
        Delivery.from_folder(spark, dumps_dir), TableStore(spark, output_dir)
    )


def prepare_sources(
    spark: SparkSession, staged_dir: str, sources_dir: str
) -> DataFrame:
    """Convert staged tables to source tables with array columns and enforced key constraints."""
    tables = SourceTables.at(spark, staged_dir)
    return source_tables.prepare_source_tables(tables, TableStore(spark, sources_dir))


def build(
    spark: SparkSession,
    sources_dir: str,
    warehouse_dir: str,
    *,
    clean_null_markers: bool = False,
) -> DataFrame:
    """Rebuild the star schema, replacing the existing warehouse."""
    sources = SourceTables.at(spark, sources_dir)
    store = TableStore(spark, warehouse_dir)
    if clean_null_markers:
        sources = lenient.without_null_markers(sources)
    warehouse.rebuild(sources, store)
    warehouse.warn_of_long_values(store)
    return warehouse.compute_control_totals(store)


def resume(
    spark: SparkSession,
    sources_dir: str,
    warehouse_dir: str,
    *,
    steps: list[str] | None = None,
) -> DataFrame:
    """Build the star schema step by step, skipping steps completed by earlier runs."""
    store = TableStore(spark, warehouse_dir)
    tables = [table for table in star.TABLES if steps is None or table.name in steps]
    warehouse.resume(SourceTables.at(spark, sources_dir), store, tables)
    return warehouse.get_build_status(store)


def load_credits(
    spark: SparkSession, sources_dir: str, warehouse_dir: str, *, batches: int = 4
) -> None:
    """Load the credits fact table in batches, skipping batches completed by earlier runs."""
    sources = SourceTables.at(spark, sources_dir)
    store = TableStore(spark, warehouse_dir)
    warehouse.load_credits_in_batches(sources, store, batches)


def append_ratings(spark: SparkSession, sources_dir: str, warehouse_dir: str) -> None:
    """Atomically append the complete rating records to the ratings fact table."""
    ratings_df = SourceTables.at(spark, sources_dir)[source.RATINGS]
    refresh.append_complete_ratings(ratings_df, TableStore(spark, warehouse_dir))


def merge_ratings(spark: SparkSession, updates_dir: str, warehouse_dir: str) -> None:
    """Merge the rating_updates table into the ratings fact table."""
    updates = read_table(spark, updates_dir, staged.RATING_UPDATES)
    refresh.merge_rating_updates(updates, TableStore(spark, warehouse_dir))


def apply_deliveries(
    spark: SparkSession,
    warehouse_dir: str,
    dumps_dirs: list[str],
    *,
    sources_dir: str | None = None,
) -> DataFrame:
    """Update all star schema tables from newer dump directories, in the order given."""
    sources = SourceTables.at(spark, sources_dir) if sources_dir else None
    incoming = (Delivery.from_folder(spark, path) for path in dumps_dirs)
    versions = deliveries.apply_deliveries(
        incoming, TableStore(spark, warehouse_dir), sources
    )
    return versions.orderBy(versions.version.desc(), "table_name")


def build_bridges(spark: SparkSession, sources_dir: str, warehouse_dir: str) -> None:
    """Build the bridge tables for genres, professions, crews and known-for titles."""
    bridges.build_bridges(
        SourceTables.at(spark, sources_dir), TableStore(spark, warehouse_dir)
    )


def build_history(
    spark: SparkSession, sources_dir: str, updates_dir: str, warehouse_dir: str
) -> None:
    """Build the rating history from the source ratings and the rating_updates table."""
    initial_ratings = SourceTables.at(spark, sources_dir)[source.RATINGS]
    updates = read_table(spark, updates_dir, staged.RATING_UPDATES)
    history.build_history(initial_ratings, updates, TableStore(spark, warehouse_dir))


def ratings_as_of(
    spark: SparkSession, warehouse_dir: str, moment: datetime
) -> DataFrame:
    """Show a point-in-time snapshot of the ratings fact table, using the rating history."""
    return history.ratings_as_of(TableStore(spark, warehouse_dir), moment)


def lay_out(spark: SparkSession, warehouse_dir: str) -> None:
    """Optimize the star schema's file layout for lookups by person, votes and title type."""
    layout.optimize_layout(TableStore(spark, warehouse_dir))


def look_up(spark: SparkSession, warehouse_dir: str, **parameters) -> DataFrame:
    """Look up credits by person name, ratings by minimum votes and titles by type."""
    return lookups.run_lookups(TableStore(spark, warehouse_dir), **parameters)


def dumps_to_leaderboard(
    spark: SparkSession, dumps_dir: str, output_dir: str, **parameters
) -> DataFrame:
    """Build the source tables, star schema and people leaderboard from a dump directory."""
    delivery = Delivery.from_folder(spark, dumps_dir)
    return publishing.dumps_to_leaderboard(delivery, output_dir, **parameters)


def publish_book(
    spark: SparkSession, warehouse_dir: str, output_dir: str, **parameters
) -> DataFrame:
    """Publish the report book's nine reports and five statistical tests."""
    catalogue = WarehouseCatalogue(TableStore(spark, warehouse_dir))
    return publishing.publish_reports(
        catalogue, TableStore(spark, output_dir), **parameters
    )


def query(
    spark: SparkSession,
    query_name: str,
    data_dir: str,
    *,
    save_to: str | None = None,
    **parameters,
) -> DataFrame:
    """Run a registered query by name, such as a report, a check or a model."""
    result = QUERIES[query_name](spark, data_dir, **parameters)
    if save_to is None:
        return result
    store = TableStore(spark, save_to)
    return store.read(publishing.publish(query_name, result, store))


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the star schema, bridge and history tables."""
    extra_tables = [
        *(bridge.table for bridge in bridges.BRIDGES),
        history.RATING_HISTORY,
    ]
    warehouse.create_views(TableStore(spark, warehouse_dir), extra_tables)
    return spark.sql(statement)


def export_titles(spark: SparkSession, staged_dir: str, output_dir: str) -> None:
    """Export the titles to a new directory for bulk loading into a database."""
    exchange.export_titles(
        read_table(spark, staged_dir, staged.TITLE_BASICS), output_dir
    )


def export_star(spark: SparkSession, warehouse_dir: str, output_dir: str) -> None:
    """Export each star schema table to a new directory for bulk loading into a database."""
    exchange.export_star(TableStore(spark, warehouse_dir), output_dir)


def transfer_people(spark: SparkSession, *, replace: bool = False) -> None:
    """Load people from the database at STARLENS_SOURCE_URL into STARLENS_WAREHOUSE_URL."""
    exchange.transfer_people(spark, *_get_databases(), replace)


def transfer_star(spark: SparkSession, files_dir: str) -> None:
    """Build the star schema in STARLENS_WAREHOUSE_URL from the database at STARLENS_SOURCE_URL."""
    exchange.transfer_star(spark, *_get_databases(), files_dir)


def stream_dump_lines(
    spark: SparkSession,
    arrivals_dir: str,
    staged_dir: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Stream incoming dump lines into the staged tables, skipping keys that already exist."""
    store = TableStore(spark, staged_dir)
    lines = read_parquet_stream(spark, arrivals_dir, staged.DUMP_LINES)
    ingest.ingest_dump_lines(lines, store, interval).awaitTermination()
    return ingest.summarize_ingest(store)


def stream_credits(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    *,
    interval: str | None = None,
) -> None:
    """Stream incoming credits into the role dimension and the credits fact table."""
    credits = read_parquet_stream(spark, arrivals_dir, staged.TITLE_PRINCIPALS)
    ingest.ingest_credits(
        credits, TableStore(spark, warehouse_dir), interval
    ).awaitTermination()


def stream_ratings(
    spark: SparkSession,
    arrivals_dir: str,
    sources_dir: str,
    output_dir: str,
    *,
    interval: str | None = None,
) -> None:
    """Stream rating updates into the latest ratings, daily totals and TV vs. film comparison."""
    sources = SourceTables.at(spark, sources_dir)
    store = TableStore(spark, output_dir)
    updates = read_parquet_stream(spark, arrivals_dir, staged.RATING_UPDATES)
    await_all(
        ratings.track_latest_ratings(updates, store, interval),
        ratings.count_daily_updates(updates, sources, store, interval),
        ratings.track_television_vs_film(updates, sources, store, interval),
    )


def unused_folders(spark: SparkSession, store_dir: str) -> str:
    """List the directories and files in a store that no published table references."""
    return "\n".join(TableStore(spark, store_dir).unused_folders())


def _get_databases() -> list[Database]:
    prefixes = "STARLENS_SOURCE_", "STARLENS_WAREHOUSE_"
    return [Database.from_settings(os.environ, prefix) for prefix in prefixes]


COMMANDS = (
    import_dumps,
    import_files,
    load_dump,
    quarantine,
    prepare_sources,
    build,
    resume,
    load_credits,
    append_ratings,
    merge_ratings,
    apply_deliveries,
    build_bridges,
    build_history,
    ratings_as_of,
    lay_out,
    look_up,
    dumps_to_leaderboard,
    publish_book,
    query,
    sql,
    export_titles,
    export_star,
    transfer_people,
    transfer_star,
    stream_dump_lines,
    stream_credits,
    stream_ratings,
    unused_folders,
)
