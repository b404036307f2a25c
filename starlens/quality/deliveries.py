"""Pre-load checks for a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.schemas import source
from starlens.schemas.table import Table
from starlens.sources.dumps import Delivery
from starlens.sources.scratch import materialize
from starlens.sources.tables import SourceTables

_KEY = ["dataset", "key_id", "key_ordering"]


def find_duplicate_delivery_keys(delivery: Delivery) -> DataFrame:
    """Find duplicate keys among the valid rows of each dataset.

    `versions` is the number of distinct rows for the key, so 1 means harmless exact duplicates.
    """
    return (
        _versions(SourceTables(delivery.source_rows))
        .groupBy(_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT version) AS versions"),
        )
        .filter("row_count > 1")
    )


def preview(delivery: Delivery, sources: SourceTables) -> DataFrame:
    """Count the new, changed, unchanged and conflicting keys in each delivered dataset.

    A key conflicts if the delivery itself has differing rows for it.
    """
    incoming_df = materialize(
        _versions(SourceTables(delivery.source_rows))
        .groupBy(_KEY)
        .agg(F.expr("IF(min(version) = max(version), min(version), NULL) AS agreed"))
    ).rows
    matched_df = (
        lookup(
            _versions(sources),
            incoming_df.filter("agreed IS NOT NULL"),
            _KEY,
            null_safe=True,
        )
        .selectExpr(*_KEY, "version = agreed AS same")
        .distinct()
    )
    return (
        union_all(
            [
                incoming_df.selectExpr("dataset", "agreed IS NULL AS disputed"),
                matched_df,
            ]
        )
        .groupBy("dataset")
        .agg(
            F.expr("count_if(NOT disputed) - count(same) AS new_keys"),
            F.expr("count_if(NOT same) AS changed_keys"),
            F.expr("count_if(same) AS unchanged_keys"),
            F.expr("count_if(disputed) AS conflicting_keys"),
        )
    )


def _versions(tables: SourceTables) -> DataFrame:
    """Union all seven tables into a common schema, with non-key columns as JSON in `version`."""
    return union_all(
        _select_row_versions(table, tables[table]) for table in source.TABLES
    )


def _select_row_versions(table: Table, df: DataFrame) -> DataFrame:
    non_key_columns = ", ".join(name for name in table.columns if name not in table.key)
    return df.selectExpr(
        f"'{table.name}' AS dataset",
        f"{table.key[0]} AS key_id",
        f"{'ordering' if 'ordering' in table.key else 'int(NULL)'} AS key_ordering",
        f"to_json(struct({non_key_columns})) AS version",
    )
