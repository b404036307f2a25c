"""Sorting and top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their rank in a `place` column.

    Spark also applies a `row_number` limit before the shuffle (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def sort_and_limit(
    df: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Sort the rows and optionally keep only the first `limit`, which avoids a global sort."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)
