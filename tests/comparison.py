"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import INPUT_TABLES

# Columns whose exact values are unspecified, with the columns they must map to one-to-one.
NONDETERMINISTIC_COLUMNS = {
    "person_key": ("nconstid", "nconst"),
    "title_key": ("tconstid", "tconst"),
    "role_key": ("category", "job", "character_name"),
    "fingerprint": ("lookup_text",),
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns and rows, ignoring row order. Nondeterministic columns are checked separately."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = [
            tuple(row.values()) for row in relation.to_arrow_table().to_pylist()
        ]
    assert [
        name for name in df.columns if name not in NONDETERMINISTIC_COLUMNS
    ] == columns

    rows = df.toArrow().to_pylist()
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)
    for name in NONDETERMINISTIC_COLUMNS.keys() & set(df.columns):
        natural_keys = [
            tuple(row.get(column) for column in NONDETERMINISTIC_COLUMNS[name])
            for row in rows
        ]
        surrogate_keys = [row[name] for row in rows]
        assert None not in surrogate_keys
        assert (
            len(set(surrogate_keys))
            == len(set(natural_keys))
            == len(set(zip(surrogate_keys, natural_keys)))
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to about eight digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the plan's scans as a string."""
    return " ".join(
        line for line in get_physical_plan(df).splitlines() if "PushedFilters" in line
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(
            got, wanted, rel_tol=1e-7, abs_tol=0 if got and wanted else 1e-12
        )
    return type(got) is type(wanted) and got == wanted
