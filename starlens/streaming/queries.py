"""Entry points that run each stream over a table's available files and return the result.

Call again with the same `output_dir` to process only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import warehouse
from starlens.schemas import staged, star
from starlens.schemas.table import Table
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables
from starlens.streaming import ingest, ratings
from starlens.streaming.batches import read_parquet_stream


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest dump lines, inserting only new keys, and return line counts per dataset."""
    store = TableStore(spark, output_dir)
    lines = _read_table_stream(spark, data_dir, staged.DUMP_LINES)
    ingest.ingest_dump_lines(lines, store).awaitTermination()
    return ingest.summarize_ingest(store)


def stream_credit_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream credits into the role dimension and fact table, and return counts per category."""
    store = TableStore(spark, output_dir)
    sources = SourceTables.at(spark, data_dir)
    warehouse.resume(sources, store, [star.DIM_TITLE, star.DIM_PERSON])
    credits = _read_table_stream(spark, data_dir, staged.TITLE_PRINCIPALS)
    ingest.ingest_credits(credits, store).awaitTermination()
    return ingest.count_credits_per_category(store)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each title's current rating and vote gain."""
    store = TableStore(spark, output_dir)
    updates = _read_table_stream(spark, data_dir, staged.RATING_UPDATES)
    ratings.track_latest_ratings(updates, store).awaitTermination()
    return ratings.latest_ratings(store)


def stream_daily_rating_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate deduplicated rating updates per day and title type, including late arrivals."""
    store = TableStore(spark, output_dir)
    updates = _read_table_stream(spark, data_dir, staged.RATING_UPDATES)
    ratings.count_daily_updates(
        updates, SourceTables.at(spark, data_dir), store
    ).awaitTermination()
    return ratings.daily_updates(store)


def stream_television_vs_film(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the television vs. film comparison after applying all rating updates."""
    store = TableStore(spark, output_dir)
    sources = SourceTables.at(spark, data_dir)
    updates = _read_table_stream(spark, data_dir, staged.RATING_UPDATES)
    ratings.track_television_vs_film(updates, sources, store).awaitTermination()
    return ratings.television_vs_film(store)


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(spark, f"{data_dir}/{table.name}.parquet", table)
