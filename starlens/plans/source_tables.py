"""Load source tables from staging. Primary keys are enforced; orphan rows are only reported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.operators.frames import union_all
from starlens.operators.joins import with_unknown_flags
from starlens.plans.changes import conflicts_table, set_conflicts_aside
from starlens.schemas import source
from starlens.schemas.table import Table
from starlens.sources.store import TableStore, TableView, Transaction
from starlens.sources.tables import SourceTables


def normalize(staged: SourceTables, table: Table, store: TableStore) -> DataFrame:
    """Write one source table row for row, without a shuffle, and return it."""
    with store.transaction() as tx:
        tx.replace(table, staged[table])
    return store.read(table)


def prepare_source_tables(staged: SourceTables, store: TableStore) -> DataFrame:
    """Overwrite the seven source tables and return a load summary.

    The summary has one row per table: `rows_in`, `rows_out`, the number of `list_items`, and the
    number of `orphan_rows` that reference an unknown title. Orphan rows are not removed.
    """
    with store.transaction() as tx:
        write_source_tables(staged, tx)
    return union_all(_summarize(table, staged, store) for table in source.TABLES)


def write_source_tables(staged: SourceTables, tx: Transaction) -> None:
    """Write the seven source tables with one row per primary key.

    Identical rows are deduplicated. If a key has conflicting rows, all of them are quarantined in
    `<name>_conflicts`, since there is no way to tell which is correct.
    """
    map_concurrently(
        tx.spark,
        lambda table: _write_deduplicated(table, staged[table], tx),
        source.TABLES,
    )


def _write_deduplicated(table: Table, df: DataFrame, tx: Transaction) -> None:
    """Write distinct rows, then rewrite the table only if the output has primary key conflicts."""
    tx.replace(table, df.distinct())
    valid_df = set_conflicts_aside(tx, table, tx.read(table))
    if tx.row_count(conflicts_table(table)):
        tx.replace(table, valid_df)


def _summarize(table: Table, staged: SourceTables, target: TableView) -> DataFrame:
    foreign_keys = source.REFERENCES[source.TITLE_BASICS].get(table, ())
    items_expr = " + ".join(
        f"coalesce(array_size({col}), 0)" for col in source.list_columns(table)
    )
    df = target.read(table).selectExpr(f"{items_expr or 0} AS items", *foreign_keys)
    parent_keys = dict.fromkeys(
        foreign_keys, target.read(source.TITLE_BASICS).select("tconst")
    )
    is_orphan = " OR ".join(f"unknown_{key}" for key in foreign_keys) or "false"
    output_df = with_unknown_flags(df, parent_keys).selectExpr(
        "items", f"{is_orphan} AS orphan"
    )
    return union_all(
        [staged[table].select(F.lit(1).alias("staged")), output_df]
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "count(staged) AS rows_in",
        "count(items) AS rows_out",
        "coalesce(sum(items), 0) AS list_items",
        "count_if(orphan) AS orphan_rows",
    )
