"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Centroids are fitted on a bounded sample. Each vector is assigned to the posting list of its nearest
centroid, and vectors near a boundary are replicated to a few more. A query searches an in-memory
centroid graph and probes the lists whose distance is within a ratio of the minimum. That ratio is
calibrated by measuring recall against brute-force search on a sample of the queries, so it adapts
to how clustered the data is.

Bundles of neighbouring lists are compared with their queries in bounded tiles, so neither a large
list nor a frequently probed one overloads a task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from starlens.llm.list_search import (
    BUNDLES_TYPE,
    RESULT_SCHEMA,
    MAX_BUNDLE_LISTS,
    bundle_list_ids,
    to_points,
    search,
    search_tiles,
)
from starlens.llm.tables import spread
from starlens.llm.texts import matrix_to_list_array, lengths_to_offsets
from starlens.llm.tiles import map_tiles, assign_tiles
from starlens.llm.training import bounded_sample
from starlens.llm.vectors import (
    as_matrix,
    rank_within_groups,
    unit_rows,
    select_valid_vectors,
    make_vector_udf,
)
from starlens.operators.joins import lookup
from starlens.operators.ranking import top_per_group
from starlens.sources.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOURS = 20
RECALL = 0.97
# Maximum vector components sampled to fit centroids: 131,072 vectors of 64 dimensions.
SAMPLE_VALUES = 1 << 23
# Maximum number of queries sampled to measure recall.
TRIAL_QUERIES = 200
# Maximum posting lists per vector. Their centroid distances must be within this ratio of the nearest.
REPLICAS = 4
BOUNDARY_RATIO = 1.1
# Target vector components per side of a tile: 32,768 vectors of 64 dimensions. Each row is shuffled
# once per block of the other side, so tiles are as large as memory allows.
TILE_VALUES = 1 << 21

_SAMPLE_PER_LIST = 16
_BEAM = 16
_RATIOS = 1 + np.geomspace(0.005, 250, 90)
_PLACES = f"struct<lists: array<long>, bundles: {BUNDLES_TYPE}>"


@dataclass(frozen=True)
class _SphereTransform:
    """Reduces maximum inner product search to nearest neighbour search by adding a dimension."""

    width: int
    longest: float

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        residual = np.maximum(1 - np.square(scaled).sum(axis=1), 0)
        return np.column_stack([scaled, np.sqrt(residual)]).astype(np.float32)

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return unit_rows(np.pad(vectors, [(0, 0), (0, 1)]))


@dataclass(frozen=True)
class VectorIndex:
    """The valid vectors with their assigned `lists` and `bundles`, and the centroid graph."""

    postings: DataFrame
    graph: CentroidGraph
    sphere: _SphereTransform
    bundle_lists: int


def build_index(
    embeddings: DataFrame, sample_values: int = SAMPLE_VALUES
) -> VectorIndex:
    """Build a vector index from the `vec_id` and `embedding` columns.

    Rows with a null id or a null, zero or non-finite vector are dropped. Shorter vectors are
    zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    vectors = select_valid_vectors(embeddings)
    norm_expr = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    count, width, max_norm = vectors.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    sphere = _SphereTransform(width or 1, max_norm or 1.0)
    sample = bounded_sample(
        vectors.select("id", "vector"), "id", sample_values // sphere.width
    )
    points = sphere.of_stored(as_matrix(sample.toArrow()["vector"], sphere.width))
    num_lists = max(1, min(round(4 * sqrt(count)), len(points) // _SAMPLE_PER_LIST))
    centroids = fit_balanced_centroids(points, num_lists)
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_bundles = max(parallelism, count * REPLICAS * sphere.width // TILE_VALUES)
    bundle_lists = min(ceil(num_lists / num_bundles), MAX_BUNDLE_LISTS)
    assign = partial(
        _places, sphere, CentroidGraph(centroids, np.arange(num_lists)), bundle_lists
    )
    assignments = make_vector_udf(assign, sphere.width, _PLACES)("vector")
    assigned = spread(vectors).withColumn("places", assignments)
    postings = materialize(assigned.select(*vectors.columns, "places.*")).rows
    # Only probe lists that are some vector's primary list, so n lists hold at least n distinct vectors.
    primary_lists = postings.selectExpr("lists[0]").distinct().collect()
    list_ids = np.array(sorted(list_id for (list_id,) in primary_lists) or [0])
    return VectorIndex(
        postings, CentroidGraph(centroids[list_ids], list_ids), sphere, bundle_lists
    )


def write_index(index: VectorIndex, location: str) -> None:
    """Write an index to a new directory, centroids last so that a partial index can't be read."""
    index.postings.write.parquet(f"{location}/postings")
    centroids = pa.table(
        {
            "list": index.graph.names,
            "point": matrix_to_list_array(index.graph.centroids),
        }
    )
    settings = {
        "longest": F.lit(index.sphere.longest),
        "bundle_lists": F.lit(index.bundle_lists),
    }
    centroids = index.postings.sparkSession.createDataFrame(centroids).withColumns(
        settings
    )
    centroids.coalesce(1).write.parquet(f"{location}/centroids")


def read_index(spark: SparkSession, location: str) -> VectorIndex:
    """Read an index written by `write_index`.

    Centroids are collected to the driver; the training sample size bounds their number.
    """
    centroids = spark.read.parquet(f"{location}/centroids").toArrow().sort_by("list")
    (first_row,) = centroids[:1].to_pylist()
    width = len(first_row["point"])
    graph = CentroidGraph(
        as_matrix(centroids["point"], width), centroids["list"].to_numpy()
    )
    postings = spark.read.parquet(f"{location}/postings")
    return VectorIndex(
        postings,
        graph,
        _SphereTransform(width - 1, first_row["longest"]),
        first_row["bundle_lists"],
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = NEIGHBOURS,
    recall: float = RECALL,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top `count` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, with ties broken by the lowest id.
    Self-matches are excluded, and a query gets fewer rows only if the index has no more. Duplicate
    rows count once. Queries use the input schema of `build_index`, and invalid ones are dropped.

    Args:
        block_rows: Rows per side of a tile. Defaults to enough rows for `TILE_VALUES` components.
    """
    sphere, beam = index.sphere, max(_BEAM, count + 1)
    vector = F.slice("vector", 1, sphere.width).alias("vector")
    queries = select_valid_vectors(queries).select("id", vector)
    postings = _limit_duplicate_vectors(index.postings, count + 1)
    probe = partial(_select_probe_lists, sphere, index.graph, beam)
    ratio = _calibrate_probe_ratio(
        probe, postings, queries, sphere.width, count, recall
    )
    bundle_lists = index.bundle_lists
    probe_udf = make_vector_udf(
        lambda vectors: bundle_list_ids(probe(ratio, vectors), bundle_lists),
        sphere.width,
        BUNDLES_TYPE,
    )
    probes = materialize(
        spread(queries).withColumn("bundles", probe_udf("vector"))
    ).rows
    columns = "id", "vector", "inline(bundles)", "0 AS clique"
    index_rows = postings.selectExpr(*columns, "true AS stored")
    query_rows = probes.selectExpr(*columns, "false AS stored")
    tiles = assign_tiles(
        index_rows.union(query_rows), block_rows or ceil(TILE_VALUES / sphere.width)
    )
    search_fn = partial(search_tiles, width=sphere.width, count=count)
    return _merge_top_k(
        map_tiles(tiles.drop("bucket", "clique"), search_fn, RESULT_SCHEMA), count
    )


def _places(
    sphere: _SphereTransform,
    graph: CentroidGraph,
    bundle_lists: int,
    vectors: np.ndarray,
) -> pa.Array:
    rows, list_ids, distances = graph.search(sphere.of_stored(vectors), _BEAM)
    rank = rank_within_groups(rows)
    is_assigned = (rank < REPLICAS) & (
        distances <= BOUNDARY_RATIO * distances[rank == 0][rows]
    )
    list_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows[is_assigned])), list_ids[is_assigned]
    )
    return pa.StructArray.from_arrays(
        [list_ids, bundle_list_ids(list_ids, bundle_lists)], ["lists", "bundles"]
    )


def _select_probe_lists(
    sphere: _SphereTransform,
    graph: CentroidGraph,
    beam: int,
    ratio: float,
    vectors: np.ndarray,
) -> pa.Array:
    rows, list_ids, _ = graph.search(sphere.of_queries(vectors), beam, ratio)
    return pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(rows)), list_ids)


def _limit_duplicate_vectors(postings: DataFrame, max_copies: int) -> DataFrame:
    """Keep the lowest `max_copies` ids per vector. Ties break by id, so the rest are never returned."""
    ids = postings.select("digest", "id").distinct()
    cutoffs = top_per_group(ids, ["digest"], [F.col("id")], max_copies).filter(
        F.col("place") == max_copies
    )
    cutoffs = materialize(cutoffs.selectExpr("digest", "id AS last")).rows
    return lookup(postings, cutoffs, "digest", "left").filter(
        "last IS NULL OR id <= last"
    )


def _calibrate_probe_ratio(
    probe,
    postings: DataFrame,
    queries: DataFrame,
    width: int,
    count: int,
    recall: float,
) -> float:
    """Return the smallest probe ratio that reaches the target recall on a sample of queries."""
    sample_queries = to_points(
        bounded_sample(queries, "id", TRIAL_QUERIES).toArrow(), width
    )
    ids, vectors, _ = sample_queries

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield search(sample_queries, to_points(batch, width), count)

    exact_top_k = _merge_top_k(
        postings.select("id", "vector").mapInArrow(search_brute_force, RESULT_SCHEMA),
        count,
    )
    ground_truth = postings.join(F.broadcast(exact_top_k), F.expr("id = vec_id"))
    ground_truth = (
        ground_truth.select("query_id", "vec_id", "lists").distinct().collect()
    )
    for ratio in _RATIOS if ground_truth else ():
        probed_lists = dict(zip(ids, map(set, probe(ratio, vectors).to_pylist())))
        measured_recall = np.mean(
            [
                not probed_lists[row.query_id].isdisjoint(row.lists)
                for row in ground_truth
            ]
        )
        if measured_recall >= recall:
            log.info(
                "Recall is %.3f on %d queries at the ratio %.3f",
                measured_recall,
                len(ids),
                ratio,
            )
            return ratio
    return _RATIOS[-1]


def _merge_top_k(candidates: DataFrame, count: int) -> DataFrame:
    """Merge per-block results. Each task prunes to the top k per query before the shuffle."""
    rank = F.expr(
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count).distinct()
