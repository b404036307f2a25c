"""Helpers for building small test inputs."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starlens.schemas import staged
from starlens.schemas.table import Table
from starlens.sources.dumps import Delivery
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables, to_source_table

INPUT_TABLES = (
    *staged.DATASETS.values(),
    staged.DUMP_LINES,
    staged.NEXT_DUMP_LINES,
    staged.RATING_UPDATES,
)

# Disable automatic broadcast joins so every operator uses its large-table code path.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Also disable AQE, so only an operator's own salting can spread a hot key over the eight tasks.
NO_SKEW_MITIGATION_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(3,1)": pa.decimal128(3, 1),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table: Table, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from positional tuples or dicts keyed by column name.

    Missing values become null. Floats are treated as ratings and converted to decimals.
    """
    records = (
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    )
    converted_records = [
        {
            name: Decimal(str(x)) if isinstance(x, float) else x
            for name, x in row.items()
        }
        for row in records
    ]
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table.types.items()
    )
    return pa.Table.from_pylist(converted_records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(x) for name, x in values.items()})
    )


def write_parquet_file(path: Path, table: Table, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(output_dir: Path, **rows: Iterable[tuple | dict]) -> str:
    """Write all input tables from rows keyed by staged table name. Omitted tables are empty."""
    for table in INPUT_TABLES:
        write_parquet_file(
            output_dir / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(output_dir)


def make_source_tables(
    spark: SparkSession, **rows: Iterable[tuple | dict]
) -> SourceTables:
    """Build source tables from staged rows keyed by dataset. Omitted datasets are empty."""

    def load_table(table: Table) -> DataFrame:
        return to_source_table(
            make_df(spark, staged.DATASETS[table.name], rows.get(table.name, [])), table
        )

    return SourceTables(load_table)


def title(
    tconst: str,
    year: int | None = 2019,
    titletype: str | None = "movie",
    **extra_fields,
) -> dict:
    return {"tconst": tconst, "startyear": year, "titletype": titletype, **extra_fields}


def dump_lines(files: Mapping[str, Iterable[str]]) -> list[tuple]:
    """Build dump_lines rows for files named `<dataset>` or `<dataset>-<n>`, prepending headers."""
    lines = [
        (name.partition("-")[0], f"{name}.tsv", line_no, line)
        for name, data in files.items()
        for line_no, line in enumerate(["header", *data], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_delivery(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> Delivery:
    return Delivery(make_df(spark, staged.DUMP_LINES, dump_lines(files)))


def reopen_store(store: TableStore) -> TableStore:
    """Open a new store instance at the same location, as a subsequent run would."""
    return TableStore(store.spark, store.location)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
