"""Optimize the star schema's file layout for data skipping by person, vote count or title type.

Each table is range-partitioned on its lookup column, so filters can skip files using Parquet
statistics. A secondary sort column spreads heavily skewed values across several files.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.errors import ReconciliationError
from starlens.operators.joins import shuffle_partitions
from starlens.schemas import star
from starlens.schemas.table import Table
from starlens.sources.store import FILE_NAME, TableStore, TableView

SORT_COLUMNS = {
    star.FACT_CREDITS: ("person_key", "title_key", "principal_ordering"),
    star.FACT_RATINGS: ("num_votes", "title_key"),
    star.DIM_TITLE: ("title_type", "title_key"),
}
ROWS_PER_FILE = 10_000_000
MIN_FILES = 16


def optimize_layout(store: TableStore) -> None:
    """Atomically rewrite each of the three tables in `SORT_COLUMNS` order, preserving rows and keys.

    This also compacts the many small loads produced by streams and deliveries.
    """
    map_concurrently(
        store.spark, lambda table: _rewrite_sorted(store, table), SORT_COLUMNS
    )


def compute_scan_fraction(
    tables: TableView, table: Table, file_predicate: Column
) -> float:
    """Return the fraction of a table's rows in files that a lookup can't skip.

    Args:
        file_predicate: Whether a file may match, given its `least` and `greatest` lookup values.
            Files written since the last `optimize_layout` always count as scanned.
    """
    file_names = {path.rpartition("/")[2] for path in tables.read(table).inputFiles()}
    skipped_files = tables.read_or_empty(_ranges_table(table)).filter(
        ~file_predicate.eqNullSafe(True)
    )
    skipped_row_count = sum(
        file.rows for file in skipped_files.collect() if file.file_name in file_names
    )
    return (tables.row_count(table) - skipped_row_count) / max(
        tables.row_count(table), 1
    )


def _rewrite_sorted(store: TableStore, table: Table) -> None:
    sort_columns = SORT_COLUMNS[table]
    df = store.read(table)
    num_files = max(
        MIN_FILES, shuffle_partitions(df), ceil(store.row_count(table) / ROWS_PER_FILE)
    )
    with store.transaction() as tx:
        tx.replace(
            table,
            df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
                *sort_columns
            ),
        )
        if tx.row_count(table) != store.row_count(table):
            raise ReconciliationError(
                f"Rearranging {table.name} changed its number of rows"
            )
        if tx.row_count(table):
            tx.replace(_ranges_table(table), _ranges(tx.read(table), sort_columns[0]))


def _ranges(df: DataFrame, column: str) -> DataFrame:
    agg_exprs = (
        f"min({column}) AS least",
        f"max({column}) AS greatest",
        "count(*) AS rows",
    )
    return df.groupBy(FILE_NAME).agg(*map(F.expr, agg_exprs))


def _ranges_table(table: Table) -> Table:
    min_max_types = dict.fromkeys(
        ("least", "greatest"), table.types[SORT_COLUMNS[table][0]]
    )
    return Table(
        f"{table.name}_ranges",
        {"file_name": "string", **min_max_types, "rows": "bigint"},
    )
