"""Incremental table updates whose cost scales with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import (
    null_safe_anti_join,
    materialize_for_join,
    prefilter_by_keys,
)
from starlens.operators.keys import latest_per_key
from starlens.schemas.table import Table
from starlens.sources.store import TableView, Transaction


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key in the key's first batch, with its count in that batch as `copies`.

    Seen keys are tracked in Spark's state store, so no stored table is read. Unlike
    `dropDuplicates`, partial aggregation reduces each key to one row per task before the shuffle.
    """
    return (
        df.selectExpr(*key_columns, "struct(*) AS row", "current_timestamp() AS batch")
        .groupBy(*key_columns)
        .agg(
            F.expr("min(row) AS row"),
            F.expr("count(*) AS copies"),
            F.expr("min(batch) = max(batch) AS is_new"),
        )
        .filter("is_new")
        .select("row.*", "copies")
    )


def append_if_absent(
    tx: Transaction, table: Table, df: DataFrame, stream_name: str
) -> None:
    """Append a stream's deduplicated rows, skipping keys already written by another job."""
    if other_loads := [
        load for load in tx.loads(table) if load.label != stream_name and load.rows
    ]:
        df = null_safe_anti_join(
            materialize_for_join(df), tx.read_loads(table, other_loads), table.key
        )
    tx.append(table, df, label=stream_name)


def append_versions(
    tx: Transaction, table: Table, df: DataFrame, batch_id: int
) -> DataFrame:
    """Append one new version per key to a table with a `batch_id` column, and return those rows.

    Old versions are compacted away only once the table exceeds twice the size of its largest load,
    so each row is rewritten an amortized constant number of times.
    """
    load = tx.append(table, df.withColumn("batch_id", F.lit(batch_id)))
    if tx.row_count(table) > 2 * max(load.rows for load in tx.loads(table)):
        tx.replace(table, get_latest_versions(tx, table))
    return tx.read_loads(table, [load])


def get_latest_versions(
    tables: TableView, table: Table, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of every key or, given `keys_df`, of at least those keys."""
    versions = tables.read_or_empty(table)
    if keys_df is not None:
        versions = prefilter_by_keys(versions, keys_df, table.key)
    if len(tables.loads(table)) <= 1:
        return versions
    return latest_per_key(versions, table.key, ["batch_id"])


def add_to_running_totals(
    tables: TableView, table: Table, increments: DataFrame
) -> DataFrame:
    """Return a small table's running totals plus `increments` (its key and the columns to sum)."""
    stored_totals = tables.read_or_empty(table).select(*increments.columns)
    sums = (
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    )
    return union_all([stored_totals, increments]).groupBy(*table.key).agg(*sums)
