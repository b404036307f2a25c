"""Input tables, from a table store or from a folder of `<table name>.parquet` files or folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.lists import split_comma_list
from starlens.schemas import source, staged
from starlens.schemas.table import Table
from starlens.sources.store import TableStore, TableView


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return _read_parquet(TableStore(spark, location), table)


def to_source_table(staged_df: DataFrame, table: Table) -> DataFrame:
    """Convert staged rows to a source table's schema: snake_case names, arrays and wider types."""
    df = staged_df.selectExpr(
        *(f"{staged.to_staged_column(c)} AS {c}" for c in table.columns)
    )
    for column in source.list_columns(table):
        df = df.withColumn(column, split_comma_list(column))
    return table.conform(df)


class SourceTables:
    """The seven source tables, loaded lazily on first access: `sources[source.TITLE_BASICS]`.

    akas and title_principals may contain duplicates; the other tables have one row per key.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> SourceTables:
        """Open a location's prepared source tables, or else convert its staged tables on read."""
        return cls.of(TableStore(spark, location))

    @classmethod
    def of(cls, store: TableView) -> SourceTables:
        """Like `at`, but for a store that is already open."""
        if store.has(source.TITLE_BASICS):
            return cls(store.read)
        return cls(
            lambda table: to_source_table(
                _read_parquet(store, staged.DATASETS[table.name]), table
            )
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def replacing(self, overrides: dict[Table, DataFrame]) -> SourceTables:
        """Return a copy with the given tables overridden."""
        return SourceTables(
            lambda table: overrides[table] if table in overrides else self[table]
        )


def _read_parquet(store: TableView, table: Table) -> DataFrame:
    if store.has(table):
        return store.read(table)
    return store.spark.read.schema(table.ddl).parquet(
        f"{store.location}/{table.name}.parquet"
    )
