"""Size-balanced sharding using a minimax contiguous partition of indivisible groups.

Groups are ordered by hash, which also randomises the corpus order. A binary search finds the
minimum capacity in bytes at which a greedy pass fits them into the shards, and shard boundaries
are chosen for that capacity.

The search runs on byte totals per hash range rather than on individual groups. Assuming that a
multi-group range can be split anywhere gives a lower bound on the capacity. Spark then refines
only the ranges that contain a shard boundary. Once every boundary falls between groups, the bound
is tight and the capacity is optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.keys import with_row_index
from starlens.sources.scratch import materialize

# Hash bits added to the prefix when refining a range, so each pass collects at most 1,024 totals
# per shard boundary.
_SPLIT_BITS = 10


class _HashRange(NamedTuple):
    """Aggregates for the groups where `hash >> shift` equals `prefix`."""

    least_hash: int
    shift: int
    prefix: int
    size: int
    rows: int
    divisible: bool


def document_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length plus one for a separator. Null counts as empty text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_group_key(text: Column | str) -> Column:
    """Return a hash key for grouping identical texts. Null counts as empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Add or replace `shard` and `slot` (position in the shard), both consecutive and zero-based.

    Minimises the largest shard size over all contiguous partitions of the groups. Within that
    capacity, boundaries are spaced as evenly as possible. Slots are ordered by group and id, and
    duplicate rows get separate slots. With fewer groups than shards, some shards are empty. Other
    columns are preserved.

    Args:
        df: Rows with `doc_id`, a positive `size` and `group` (a 64-bit hash). Only the id may be null.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = materialize(df).rows
    shard_offsets = F.lit(_compute_shard_offsets(df, num_shards)).cast("array<long>")
    indexed = with_row_index(df, "slot", "group", "doc_id")
    shard = F.size(F.filter(shard_offsets, lambda offset: offset <= F.col("slot"))) - 1
    return indexed.withColumns(
        {"shard": shard, "slot": F.col("slot") - shard_offsets[shard]}
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with `slot` and a `document` struct.

    Identical texts are assigned to the same shard.
    """
    df = docs.select(
        "doc_id",
        document_size("text").alias("size"),
        text_group_key("text").alias("group"),
        F.struct("*").alias("document"),
    )
    assigned = assign_shards(df, num_shards).select("shard", "slot", "document")
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_offsets(df: DataFrame, num_shards: int) -> list[int]:
    """Return the starting row offset of each shard."""
    ranges = _collect_range_totals(df, F.lit(64 - _SPLIT_BITS))
    while True:
        partitioner = _RangePartitioner(ranges)
        boundaries = partitioner.even_cuts(num_shards)
        to_refine = {
            partitioner.range_at(boundary)
            for boundary in boundaries
            if not partitioner.is_edge(boundary)
        }
        if not to_refine:
            row_offsets = [0, *accumulate(hash_range.rows for hash_range in ranges)]
            return [
                row_offsets[partitioner.range_at(boundary)] for boundary in boundaries
            ]
        subranges = _collect_range_totals(
            df, _refinement_shift([ranges[index] for index in to_refine])
        )
        ranges = sorted(
            subranges
            + [
                hash_range
                for index, hash_range in enumerate(ranges)
                if index not in to_refine
            ]
        )


def _refinement_shift(ranges: list[_HashRange]) -> Column:
    """Return the bit shift that subdivides the given ranges, or null for rows outside them."""
    prefixes_by_shift = defaultdict(list)
    for hash_range in ranges:
        prefixes_by_shift[hash_range.shift].append(hash_range.prefix)
    return F.coalesce(
        *(
            F.when(
                F.shiftright("group", shift).isin(prefixes), max(shift - _SPLIT_BITS, 0)
            )
            for shift, prefixes in prefixes_by_shift.items()
        )
    )


def _collect_range_totals(df: DataFrame, shift: Column) -> list[_HashRange]:
    totals = (
        df.select("group", "size", shift.alias("shift"))
        .filter("shift IS NOT NULL")
        .groupBy("shift", F.expr("shiftright(group, shift) AS prefix"))
        .agg(
            F.expr("min(group) AS least_hash"),
            F.expr("sum(size) AS size"),
            F.expr("count(*) AS rows"),
            F.expr("min(group) < max(group) AS divisible"),
        )
    )
    return sorted(_HashRange(**row.asDict()) for row in totals.collect())


class _RangePartitioner:
    """Partitions hash ranges by cumulative bytes, splitting between ranges or inside divisible ones."""

    def __init__(self, ranges: list[_HashRange]):
        self._edges = [0, *accumulate(hash_range.size for hash_range in ranges)]
        self._divisible = [hash_range.divisible for hash_range in ranges] + [False]
        self._total = self._edges[-1]

    def range_at(self, offset: int) -> int:
        return bisect_right(self._edges, offset) - 1

    def is_edge(self, offset: int) -> bool:
        return self._edges[self.range_at(offset)] == offset

    def even_cuts(self, num_shards: int) -> list[int]:
        """Return the starting byte offset of each shard at the minimum feasible capacity."""
        capacity = bisect_left(
            range(self._total), True, key=lambda size: self._fits(size, num_shards)
        )
        # With n shards remaining, the next must start at or after min_starts[n] for the rest to fit.
        min_starts = [self._total]
        for _ in range(num_shards - 1):
            min_starts.append(self._cut_from(max(min_starts[-1] - capacity, 0)))
        boundaries = [0]
        for remaining in range(num_shards - 1, 0, -1):
            start = boundaries[-1]
            target = start + (self._total - start) // (remaining + 1)
            below = self._cut_until(target)
            above = self._cut_from(target)
            nearest = below if target - below <= above - target else above
            lower_bound = max(
                min_starts[remaining], self._cut_from(min(start + 1, self._total))
            )
            boundaries.append(
                min(max(nearest, lower_bound), self._cut_until(start + capacity))
            )
        return boundaries

    def _fits(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self._cut_until(offset + capacity)
        return offset == self._total

    def _cut_until(self, offset: int) -> int:
        index = self.range_at(offset)
        return offset if self._divisible[index] else self._edges[index]

    def _cut_from(self, offset: int) -> int:
        is_valid_boundary = self._cut_until(offset) == offset
        return offset if is_valid_boundary else self._edges[self.range_at(offset) + 1]
