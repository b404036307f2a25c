"""Table definition: a schema and the constraints that jobs validate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        types: SQL type of each column, in schema order.
        key: Natural key columns, compared with null-safe equality.
        surrogate: Surrogate key column, if the table has one.
        required: Non-nullable columns.
        references: Referenced table for each foreign key. Its key column has the same name.
        max_lengths: Maximum string length of each column in a database, in code points.
        sorted_by: Sort order within each file, so filters on these columns can skip most pages.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins."""
        nulls = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.types.items()
        )
        return spark.range(0).selectExpr(*nulls).limit(0)
