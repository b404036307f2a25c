"""Skew-tolerant joins.

A table is broadcast only after its size is checked against `spark.sql.autoBroadcastJoinThreshold`.
Larger tables use a shuffle join, with hot keys salted across many tasks. A shuffle hash join is
used if each partition of the table is within the same threshold; otherwise the join falls back to
sort-merge, which can spill.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starlens.sources.scratch import materialize

# Minimum fraction of rows for a key to be hot. Milder skew is left to adaptive query execution.
HOT_KEY_MIN_FRACTION = 0.005
PROBE_FRACTION = 0.01

# Broadcast the rows of the COMMON_KEYS most frequent keys, unless their files exceed COMMON_BYTES.
COMMON_KEYS = 100_000
COMMON_BYTES = 16 << 20

# Salts hash to random partitions, so an even distribution needs many more salts than partitions.
SALTS_PER_PARTITION = 8
MIN_SALTS = 1024

# Maximum number of keys to collect for an IN filter, which is pushed down to skip files.
MAX_FILTER_VALUES = 1000

# Bloom filter size in 64-bit words. The false positive rate is about 1 in 80 at ten million keys.
# More than BLOOM_KEY_BYTES of keys would saturate the filter.
BLOOM_WORDS = 1 << 21
BLOOM_KEY_BYTES = 256 << 20

# Approximate ratio of in-memory size (in a hash table or sort) to Parquet file size.
MEMORY_EXPANSION_FACTOR = 8

_SALT_COLUMN = "_slot"


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame, shares: int = 1) -> bool:
    """Return whether each of a table's `shares` equal partitions fits the broadcast threshold."""
    threshold = _get_conf_bytes(table, "spark.sql.autoBroadcastJoinThreshold", "10m")
    return _fits_size_limit(table, shares * threshold)


def repartition_by_size(
    key: Sequence[str | Column], *tables: DataFrame
) -> list[DataFrame]:
    """Co-partition tables by key, basing the partition count on the largest table's file size.

    Intended for sorts and high-cardinality aggregations. Spark would otherwise run a partial
    aggregation before the shuffle, which spills, and size post-shuffle partitions by compressed
    bytes. If all tables are small, they are returned unchanged.
    """
    target_bytes = _get_conf_bytes(
        tables[0], "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    partition_count = (
        max(map(_file_bytes, tables)) * MEMORY_EXPANSION_FACTOR // target_bytes
    )
    if partition_count <= tables[0].sparkSession.sparkContext.defaultParallelism:
        return list(tables)
    return [
        table.repartition(max(partition_count, shuffle_partitions(table)), *key)
        for table in tables
    ]


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a subset of a large table so that join planning uses its actual size."""
    return rows if fits_broadcast(rows) else materialize(rows).rows


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, with methods for salting them.

    Hot keys are detected from a sample. They affect only how the work is distributed, never the
    join result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> HotKeys:
        return KeySample(rows, columns).hot_keys(columns)

    @property
    def join_columns(self) -> list[str]:
        """Join keys for `spread` and `replicate` output, including the salt if any key is hot."""
        return [*self.columns, _SALT_COLUMN] if self.hashes else list(self.columns)

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return f"{_hash_sql(self.columns)} IN ({hashes})" if hashes else "false"

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        if not self.hashes:
            return rows
        # The partition ID separates identical rows. Unlike a random salt, it is stable on retry.
        salt = (
            f"pmod({_hash_sql(['spark_partition_id()', *rows.columns])}, {self.salts})"
        )
        return rows.withColumn(
            _SALT_COLUMN, F.expr(f"IF({self.is_hot}, int({salt}), 0)")
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt values."""
        if not self.hashes:
            return table
        salts = f"sequence(0, IF({self.is_hot}, {self.salts - 1}, 0))"
        return table.withColumn(_SALT_COLUMN, F.explode(F.expr(salts)))


class KeySample:
    """Lazily samples a DataFrame to detect the hot values of several join keys in one pass."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = [tuple(key) for key in keys]

    def hot_keys(self, key: Sequence[str]) -> HotKeys:
        sample_size, *top_k_per_key = self._counts
        top_k = top_k_per_key[self._keys.index(tuple(key))]
        min_count = max(HOT_KEY_MIN_FRACTION * sample_size, 2)
        hashes = tuple(key_hash for key_hash, count in top_k if count >= min_count)
        salt_count = max(
            MIN_SALTS, SALTS_PER_PARTITION * shuffle_partitions(self._rows)
        )
        return HotKeys(tuple(key), hashes, salt_count)

    def common_keys(self, key: Sequence[str]) -> tuple[DataFrame, Column]:
        """Return the hashes of the `COMMON_KEYS` most frequent keys and their join condition."""
        counts = self._sample.groupBy(F.expr(f"{_hash_sql(key)} AS _hash")).count()
        top_hashes = (
            counts.orderBy(F.desc("count"), "_hash").limit(COMMON_KEYS).select("_hash")
        )
        return F.broadcast(materialize(top_hashes).rows), F.expr(
            f"{_hash_sql(key)} = _hash"
        )

    @cached_property
    def _sample(self) -> DataFrame:
        columns = {name: None for key in self._keys for name in key}
        return self._rows.select(*columns).sample(PROBE_FRACTION, seed=0)

    @cached_property
    def _counts(self) -> Row:
        top_k_exprs = (
            f"approx_top_k({_hash_sql(key)}, {round(1 / HOT_KEY_MIN_FRACTION)})"
            for key in self._keys
        )
        return self._sample.selectExpr("count(*)", *top_k_exprs).collect()[0]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    probe: DataFrame | KeySample | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        null_safe: Treat null keys as equal.
        probe: Source to sample for hot keys if `rows` is costly to compute, usually its base table.
        sized: Apply `repartition_by_size`, for a result that will be sorted or deduplicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, null_safe)
    if not isinstance(probe, KeySample):
        probe = KeySample(rows if probe is None else probe, keys)
    hot_keys = probe.hot_keys(keys)
    salted = hot_keys.spread(rows)
    replicated = hot_keys.replicate(table)
    if sized and not null_safe:
        salted, replicated = repartition_by_size(
            hot_keys.join_columns, salted, replicated
        )
    if fits_broadcast(table, shares=shuffle_partitions(table)):
        replicated = replicated.hint("shuffle_hash")
    return _join(salted, replicated, hot_keys.join_columns, how, null_safe).drop(
        _SALT_COLUMN
    )


def split_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    probe: KeySample,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner `lookup` on skewed keys as a broadcast join plus a shuffle join.

    Lookup rows for the most frequent keys are broadcast, so only the remaining keys are shuffled.
    Frequent keys are chosen from a sample and do not affect the result. `rows` is read twice.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on, null_safe=null_safe)
    common_keys = probe.common_keys(on)
    frequent = materialize(table.join(*common_keys, "left_semi")).rows
    remaining = table.join(*common_keys, "left_anti")
    if not _fits_size_limit(frequent, COMMON_BYTES):
        return lookup(rows, table, on, null_safe=null_safe, probe=probe)
    if fits_broadcast(table, shares=shuffle_partitions(table)):
        remaining = remaining.hint("shuffle_hash")
    broadcast_joined = _join(
        rows.join(*common_keys, "left_semi"),
        F.broadcast(frequent),
        on,
        "inner",
        null_safe,
    )
    return broadcast_joined.union(
        _join(rows.join(*common_keys, "left_anti"), remaining, on, "inner", null_safe)
    )


def collect_values_if_small(rows: DataFrame, column: str) -> list | None:
    """Collect a column's values, or return None if there are more than `MAX_FILTER_VALUES` rows."""
    values = [value for (value,) in rows.select(column).take(MAX_FILTER_VALUES + 1)]
    return values if len(values) <= MAX_FILTER_VALUES else None


def prefilter_by_keys(
    table: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table to the keys in `filter_df` without shuffling it.

    This is only an optimization for a later join. If the keys are too large to broadcast, a
    bounded-size Bloom filter is used instead, which allows false positives. If they are too large
    for that as well, the table is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    keys = filter_df.select(
        *(F.col(name).cast(table.schema[name].dataType) for name in on)
    )
    if fits_broadcast(keys):
        return _join(
            table, F.broadcast(keys.distinct()), on, "left_semi", null_safe=True
        )
    if not _fits_size_limit(keys, BLOOM_KEY_BYTES):
        return table
    return materialize(table.join(*_build_bloom_filter(keys, on), "left_semi")).rows


def exclude_keys(
    table: DataFrame, excluded_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join a large table against `excluded_df`. Keys containing a null never match.

    If the keys are too large to broadcast, only rows that pass their Bloom filter are shuffled.
    """
    keys = excluded_df.select(
        *(F.col(name).cast(table.schema[name].dataType) for name in on)
    )
    if (
        fits_broadcast(table)
        or fits_broadcast(keys)
        or not _fits_size_limit(keys, BLOOM_KEY_BYTES)
    ):
        return table.join(keys, list(on), "left_anti")
    bloom = _build_bloom_filter(keys, on)
    false_positives = table.join(*bloom, "left_semi").join(keys, list(on), "left_anti")
    return table.join(*bloom, "left_anti").unionByName(false_positives)


def null_safe_semi_join(
    table: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key is in `filter_df`, treating nulls as equal."""
    keys = filter_df.select(*key).distinct()
    return lookup(
        prefilter_by_keys(table, filter_df, key), keys, key, "left_semi", null_safe=True
    )


def null_safe_anti_join(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`, treating nulls as equal."""
    existing_keys = prefilter_by_keys(existing.select(*key), incoming, key)
    return _join(incoming, existing_keys, key, "left_anti", null_safe=True)


def find_missing_values(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values of `column` missing from `reference_df`, treating nulls as equal.

    Integers are packed into bitmaps of 64 consecutive values per row, so dense surrogate keys
    produce very little shuffle data.
    """
    df, reference_df = df.select(column), reference_df.select(column)
    if not {sql_type for _, sql_type in df.dtypes + reference_df.dtypes} <= {
        "int",
        "bigint",
    }:
        return _join(df.distinct(), reference_df, [column], "left_anti", null_safe=True)

    def to_bitmap(values: DataFrame, alias: str) -> DataFrame:
        bits = F.expr(
            f"bit_or(shiftleft(1L, int(coalesce({column}, 0) & 63))) AS {alias}"
        )
        return values.groupBy(F.expr(f"shiftright({column}, 6) AS _word")).agg(bits)

    return (
        _join(
            to_bitmap(df, "_used"),
            to_bitmap(reference_df, "_known"),
            ["_word"],
            "left",
            null_safe=True,
        )
        .selectExpr("_word", "_used & ~coalesce(_known, 0) AS _lacking")
        .filter("_lacking != 0")
        .selectExpr(
            "_word",
            "explode(filter(sequence(0, 63), n -> getbit(_lacking, n) = 1)) AS n",
        )
        .selectExpr(f"shiftleft(_word, 6) | n AS {column}")
    )


def with_unknown_flags(
    rows: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `unknown_<column>` flags for values missing from the single-column reference tables.

    If a reference table is too large to broadcast, the missing values are computed first. There are
    usually few enough to broadcast, which still avoids shuffling `rows`.
    """
    flagged = rows
    for column, values in references.items():
        flag_col = f"unknown_{column}"
        lookup_values = values.toDF(column)
        use_missing_values = not fits_broadcast(lookup_values)
        if use_missing_values:
            lookup_values = materialize_for_join(
                find_missing_values(rows, lookup_values, column)
            )
        flag_lookup = lookup_values.withColumn(flag_col, F.lit(use_missing_values))
        flagged = lookup(
            flagged,
            flag_lookup,
            column,
            "left",
            null_safe=use_missing_values,
            probe=rows,
        )
        flagged = flagged.fillna({flag_col: not use_missing_values})
    return flagged


def _build_bloom_filter(keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a Bloom filter's 64-bit words and the join condition that tests membership."""
    word_index = f"pmod({_hash_sql(on)}, {BLOOM_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, {_hash_sql(on)} >> {shift} & 63)" for shift in (40, 46, 52)
    )
    bloom = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(bloom), F.expr(
        f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"
    )


def _get_conf_bytes(rows: DataFrame, conf_key: str, default: str) -> int:
    value = rows.sparkSession.conf.get(conf_key, default)
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", value.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _file_bytes(table: DataFrame) -> int:
    """Return the total size of a table's source files, counting repeated scans once."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        {
            scan.stats().sizeInBytes()
            for scan in scans
            if scan.nodeName() == "LogicalRelation"
        }
    )


def _fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Return whether a table's estimated size or its total input size is within `max_bytes`.

    The input size matters for equi-joins, which Spark estimates as a cross product. PySpark has no
    public API for either statistic, which is why its minor version is pinned.
    """
    if max_bytes < 0:
        return False
    plan = table._jdf.queryExecution().optimizedPlan()
    if plan.stats().sizeInBytes() <= max_bytes:
        return True
    leaves = plan.collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        <= max_bytes
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return rows.join(table, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
