"""Task-local top-k search over bundles of posting lists.

Lists with consecutive ids have nearby centroids, so they are shuffled together as a bundle. Each
vector or query is shuffled once per bundle, with a bitmask of the lists it belongs to or probes. A
query is matched against exactly the vectors in its probed lists, regardless of bundle size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starlens.llm.texts import lengths_to_offsets
from starlens.llm.tiles import Tiles
from starlens.llm.vectors import as_matrix, rank_within_groups

# A bundle's bitmask has one bit per list and must fit in a positive long.
MAX_BUNDLE_LISTS = 63

BUNDLES_TYPE = "array<struct<bucket: long, bits: long>>"
RESULT_SCHEMA = "query_id long, vec_id long, score double"

_ROW_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 16_384
_EMPTY_RESULT = pa.RecordBatch.from_pylist(
    [], pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})
)


class Points(NamedTuple):
    """Vectors with their ids and posting list bitmasks."""

    ids: np.ndarray
    vectors: np.ndarray
    bits: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Points":
        return self._make(column[rows] for column in self)


def to_points(rows: pa.RecordBatch | pa.Table, width: int) -> Points:
    """Convert `id`, `vector` and `bits` columns to `Points`. Without `bits`, all share one list."""
    bits = (
        rows["bits"].to_numpy()
        if "bits" in rows.column_names
        else np.ones(len(rows), np.int64)
    )
    return Points(rows["id"].to_numpy(), as_matrix(rows["vector"], width), bits)


def bundle_list_ids(list_ids: pa.ListArray, bundle_size: int) -> pa.ListArray:
    """Group each row's list ids into bundles of `bundle_size` consecutive ids (`BUNDLES_TYPE`)."""
    row_idx = list_ids.value_parent_indices().to_numpy()
    flat_ids = list_ids.flatten().to_numpy()
    bundle_ids, bit_positions = np.divmod(
        flat_ids[np.lexsort((flat_ids, row_idx))], bundle_size
    )
    starts = np.flatnonzero(
        np.diff(row_idx, prepend=-1) | np.diff(bundle_ids, prepend=-1)
    )
    bits = np.bitwise_or.reduceat(1 << bit_positions, starts)
    entries = pa.StructArray.from_arrays([bundle_ids[starts], bits], ["bucket", "bits"])
    counts = np.bincount(row_idx[starts], minlength=len(list_ids))
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), entries)


def search_tiles(
    batch: pa.RecordBatch, tiles: Tiles, width: int, count: int
) -> pa.RecordBatch:
    """Return the top `count` matches per query within each tile."""
    points = to_points(batch, width)
    return pa.concat_batches(
        [
            search(points.take(query_rows), points.take(stored_rows), count)
            for stored_rows, query_rows in tiles
        ]
    )


def search(queries: Points, stored: Points, count: int) -> pa.RecordBatch:
    """Return the top `count` matches in each query's lists, without self-matches or duplicates."""
    stored = _deduplicate_points(stored)
    blocks = list(_blocks_by_list(stored.bits))
    results = [_EMPTY_RESULT]
    for start in range(0, len(queries.ids), _ROW_BATCH_SIZE):
        query_batch = queries.take(slice(start, start + _ROW_BATCH_SIZE))
        candidates = [_EMPTY_RESULT]
        for rows, bits in blocks:
            block_queries = query_batch.take((query_batch.bits & bits) != 0)
            candidates.append(_search_block(block_queries, stored.take(rows), count))
        results.append(_top_k_per_query(pa.concat_batches(candidates), count))
    return pa.concat_batches(results)


def _deduplicate_points(points: Points) -> Points:
    points = points.take(np.lexsort((points.vectors.sum(axis=1), points.ids)))
    dup_idx = np.flatnonzero(np.diff(points.ids) == 0) + 1
    dup_idx = dup_idx[
        (points.vectors[dup_idx] == points.vectors[dup_idx - 1]).all(axis=1)
    ]
    return points.take(np.delete(np.arange(len(points.ids)), dup_idx))


def _blocks_by_list(bits: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (row indices, bitmask) blocks, each covering a few short lists or part of a long one."""
    list_idx, row_idx = np.nonzero(bits >> np.arange(MAX_BUNDLE_LISTS)[:, None] & 1)
    for start in range(0, len(row_idx), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        yield np.unique(row_idx[chunk]), np.bitwise_or.reduce(1 << list_idx[chunk])


def _search_block(queries: Points, stored: Points, count: int) -> pa.RecordBatch:
    """Return the top `count` matches per query within a block.

    Rounding in a matrix product varies by position, so the product is used only to select
    candidates. These are rescored with a fixed summation order, so a pair gets the same score in
    every block and duplicate vectors tie.
    """
    is_eligible = (queries.ids[:, None] != stored.ids) & (
        (queries.bits[:, None] & stored.bits) != 0
    )
    approx_scores = np.where(is_eligible, queries.vectors @ stored.vectors.T, -np.inf)
    kth = max(len(stored.ids) - count, 0)
    tolerance = (
        1e-12 * np.abs(queries.vectors).sum(axis=1) * np.abs(stored.vectors).max()
    )
    min_scores = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, stored_idx = np.nonzero(
        is_eligible & (approx_scores >= min_scores[:, None])
    )
    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        products = queries.vectors[query_idx[chunk]] * stored.vectors[stored_idx[chunk]]
        scores[chunk] = np.cumsum(products, axis=1)[:, -1]
    candidates = pa.record_batch(
        [queries.ids[query_idx], stored.ids[stored_idx], scores], _EMPTY_RESULT.schema
    )
    return _top_k_per_query(candidates, count)


def _top_k_per_query(candidates: pa.RecordBatch, count: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((vec_ids, -scores, query_ids))
    equals_previous = [
        column[order[1:]] == column[order[:-1]]
        for column in (query_ids, vec_ids, scores)
    ]
    order = np.delete(order, np.flatnonzero(np.all(equals_previous, axis=0)) + 1)
    return candidates.take(order[rank_within_groups(query_ids[order]) < count])
