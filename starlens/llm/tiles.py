"""Pairwise comparison of each bucket's stored rows and probe rows, in tiles of bounded size.

Both sides of a bucket are split into blocks, so a task handles one block from each side at a time
regardless of bucket size. Blocks are compared as matrices, so pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import lookup
from starlens.sources.scratch import materialize

# Approximate number of rows on each side of a tile.
BLOCK_ROWS = 1024

Tiles = list[tuple[slice, slice]]


def assign_tiles(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replicate rows so that each (stored, probe) pair in a bucket shares exactly one `tile`.

    Rows that could only pair with themselves are dropped. Rows in the same clique are not paired.

    Args:
        df: Rows with `id`, `bucket`, a `stored` flag, `clique` (0 for none) and any other columns.
            This DataFrame is scanned multiple times.
    """
    side_stats = df.groupBy("bucket", "stored", "clique").agg(
        F.expr(f"int(ceil(count(*) / {block_rows})) AS blocks"),
        F.expr("min(id) AS least"),
        F.expr("max(id) AS greatest"),
    )
    buckets = side_stats.groupBy("bucket").agg(
        F.expr("collect_list(struct(stored, clique, blocks)) AS sides"),
        F.expr(
            "any(stored) AND any(NOT stored) AND min(least) < max(greatest) AS shared"
        ),
    )
    shared_buckets = materialize(buckets.filter("shared").drop("shared")).rows
    num_blocks = "filter(sides, s -> s.stored = stored AND s.clique = clique)[0].blocks"
    other_sides = (
        "filter(sides, s -> s.stored != stored AND (s.clique != clique OR clique = 0))"
    )
    own_key = "clique, block"
    other_key = "other.clique, other_block"
    tile_id = f"IF(stored, xxhash64(bucket, {own_key}, {other_key}), xxhash64(bucket, {other_key}, {own_key}))"
    return (
        lookup(df, shared_buckets, "bucket")
        .selectExpr(
            "*",
            f"pmod(hash(id), {num_blocks}) AS block",
            f"explode({other_sides}) AS other",
        )
        .selectExpr("*", "explode(sequence(0, other.blocks - 1)) AS other_block")
        .selectExpr(*df.columns, f"{tile_id} AS tile")
    )


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `compare` on batches of complete tiles, passing each tile's stored and probe slices."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            if tiles := _get_tile_slices(batch):
                yield compare(batch, tiles)

    sorted_df = df.repartition("tile").sortWithinPartitions("tile", F.desc("stored"))
    return sorted_df.mapInArrow(process_batches, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _get_tile_slices(batch: pa.RecordBatch) -> Tiles:
    _, starts = np.unique(batch["tile"], return_index=True)
    stored_counts = np.add.reduceat(
        np.asarray(batch["stored"]), starts, dtype=np.int64
    ).tolist()
    return [
        (slice(start, start + count), slice(start + count, end))
        for (start, end), count in zip(
            pairwise([*starts.tolist(), len(batch)]), stored_counts
        )
        if 0 < count < end - start
    ]
