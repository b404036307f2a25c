"""Surrogate key generation and deduplication by natural key."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row offset in the low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def with_dense_keys(df: DataFrame, key_col: str, after: int = 0) -> DataFrame:
    """Assign consecutive keys starting at `after` + 1 without shuffling the rows.

    Rows are checkpointed with their offset within the partition, so executor loss can't change a
    key. Only one row count per partition is collected to convert the offsets into keys.
    """
    checkpointed = checkpoint(df.withColumn(key_col, F.monotonically_increasing_id()))
    partition_sql = f"CAST(shiftright({key_col}, {_ROW_OFFSET_BITS}) AS INT)"
    partition_sizes = dict(
        checkpointed.groupBy(F.expr(partition_sql)).count().collect()
    )
    key_offsets, next_key = [], after + 1
    for partition_id in range(max(partition_sizes, default=0) + 1):
        key_offsets.append(next_key - (partition_id << _ROW_OFFSET_BITS))
        next_key += partition_sizes.get(partition_id, 0)
    offset_sql = (
        f"from_json('{json.dumps(key_offsets)}', 'array<bigint>')[{partition_sql}]"
    )
    return checkpointed.withColumn(key_col, F.expr(f"{key_col} + {offset_sql}"))


def with_row_index(df: DataFrame, index_col: str, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by the `order_by` columns.

    Rows are range-partitioned on all sort columns, so a hot value in the first column is split
    across tasks by the remaining ones. The input is read twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_dense_keys(sorted_df, index_col, after=-1)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(*key).count().filter("count > 1").drop("count")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by `order_by`. The other columns break ties deterministically.

    Unlike a window, the aggregate reduces a hot key to one row per task before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*df.columns)
