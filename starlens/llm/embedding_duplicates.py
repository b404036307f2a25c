"""Near-duplicate embedding detection using multiprobe cross-polytope LSH with exact verification.

Bucketing shuffles only ids; vectors are joined in only for buckets with candidate pairs. Exact
cosine similarities are computed in tiles, and each pair is counted in the first bucket where it
collides. Tasks emit link counts and spanning edges rather than all pairs.

Large duplicate groups need no pairwise comparisons. Identical vectors are deduplicated into one
weighted row. Vectors within half the threshold angle of a dense centre form a clique by the
triangle inequality.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.components import assign_component_ids, local_components
from starlens.llm.cross_polytope import (
    NUM_PROBES,
    CrossPolytopeHash,
    get_table_index,
    probes_home_bucket,
)
from starlens.llm.texts import matrix_to_list_array
from starlens.llm.tiles import Tiles, map_tiles, assign_tiles
from starlens.llm.training import bounded_sample
from starlens.llm.vectors import (
    DIGEST_SQL,
    IS_VALID_VECTOR_SQL,
    as_matrix,
    unit_rows,
    select_valid_vectors,
    make_vector_udf,
)
from starlens.operators.joins import lookup
from starlens.sources.scratch import materialize

THRESHOLD = 0.95
RECALL = 0.999
# Every pair in a tile may match, and each needs about 100 bytes during verification.
BLOCK_ROWS = 512
# Sample size for finding dense centres, which serve only to reduce comparisons.
CENTRE_SAMPLE = 2048

_LEAST_CROWD = 4


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links` and `component_id` (its connected component's min id).

    Pairs with cosine similarity below the threshold are never linked. A pair exactly at the
    threshold is found with probability `recall`. Rows with a null id or a null, zero or non-finite
    vector have no links. Shorter vectors are zero-padded. Repeated rows are linked like any other
    duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    distinct_df, num_vectors = materialize(
        select_valid_vectors(embeddings)
        .groupBy("digest")
        .agg(
            *map(
                F.expr,
                ("min(id) AS id", "count(*) AS weight", "first(vector) AS vector"),
            )
        )
    )
    width = distinct_df.agg(F.max(F.size("vector"))).first()[0] or 1
    family = CrossPolytopeHash.tuned(width, num_vectors, threshold, recall)
    hashed_df = materialize(_hash_vectors(distinct_df, family, threshold)).rows
    verified_df = _find_verified_edges(hashed_df, family, threshold, block_rows)
    edges_df = materialize(verified_df.unionByName(_build_clique_edges(hashed_df))).rows
    groups_df = (
        distinct_df.join(
            edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(assign_component_ids(edges_df.select("id", "linked")), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + weight - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    digests_df = embeddings.selectExpr(
        "bigint(vec_id)", f"IF({IS_VALID_VECTOR_SQL}, {DIGEST_SQL}, NULL) AS digest"
    )
    return lookup(digests_df, groups_df, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _hash_vectors(
    distinct_df: DataFrame, family: CrossPolytopeHash, threshold: float
) -> DataFrame:
    sample = bounded_sample(distinct_df, "id", CENTRE_SAMPLE).select("vector").toArrow()
    centres = _find_dense_centres(
        unit_rows(as_matrix(sample["vector"], family.width)), threshold
    )
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-12

    def assign_buckets_and_clique(vectors: np.ndarray) -> pa.Array:
        vectors = unit_rows(vectors)
        buckets = matrix_to_list_array(
            family.buckets(vectors).reshape(len(vectors), -1)
        )
        clique_ids = np.insert(
            vectors @ centres.T, 0, half_angle_cosine, axis=1
        ).argmax(axis=1)
        return pa.StructArray.from_arrays([buckets, clique_ids], ["buckets", "clique"])

    assign_udf = make_vector_udf(
        assign_buckets_and_clique,
        family.width,
        "struct<buckets: array<long>, clique: long>",
    )
    assigned_df = distinct_df.withColumn("placed", assign_udf("vector"))
    return assigned_df.select("id", "weight", "vector", "placed.*")


def _find_dense_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = sample @ sample.T >= threshold
    unassigned = np.ones(len(sample), bool)
    centres = []
    for neighbours in adjacency[np.argsort(-adjacency.sum(axis=1), kind="stable")]:
        if (cluster_mask := neighbours & unassigned).sum() >= _LEAST_CROWD:
            centres.append(sample[cluster_mask].mean(axis=0))
            unassigned &= ~cluster_mask
    return unit_rows(np.reshape(centres, (-1, sample.shape[1])))


def _build_clique_edges(hashed_df: DataFrame) -> DataFrame:
    members_df = hashed_df.filter("clique > 0")
    # Safe to broadcast: the sample size bounds the number of cliques.
    cliques_df = members_df.groupBy("clique").agg(
        F.expr("sum(weight) AS total"), F.expr("min(id) AS linked")
    )
    joined_df = members_df.join(F.broadcast(cliques_df), "clique")
    return joined_df.selectExpr("id", "total - weight AS links", "linked")


def _find_verified_edges(
    hashed_df: DataFrame, family: CrossPolytopeHash, threshold: float, block_rows: int
) -> DataFrame:
    """Return rows of `id`, a partial `links` count and a `linked` id in the same component."""
    entries_df = hashed_df.selectExpr(
        "id", "clique", "posexplode(buckets) AS (probe, bucket)"
    )
    index_df = entries_df.filter(f"probe % {NUM_PROBES} = 0").drop("probe")
    buckets_df = index_df.groupBy("bucket").agg(
        F.expr("IF(count(*) = 1, min(id), NULL) AS only_host")
    )
    probes_df = lookup(entries_df.drop("probe"), buckets_df, "bucket").filter(
        "NOT id <=> only_host"
    )
    probes_df = materialize(probes_df.drop("only_host")).rows
    stored_df = materialize(
        lookup(index_df, probes_df.select("bucket").distinct(), "bucket")
    ).rows
    candidates_df = stored_df.selectExpr("*", "true AS stored").union(
        probes_df.selectExpr("*", "false")
    )
    tiled_df = assign_tiles(candidates_df, block_rows).join(
        hashed_df.select("id", "weight", "vector"), "id"
    )
    verify = partial(_verify_candidates, family=family, threshold=threshold)
    return map_tiles(
        tiled_df.drop("clique"), verify, "id long, links long, linked long"
    )


def _verify_candidates(
    batch: pa.RecordBatch, tiles: Tiles, family: CrossPolytopeHash, threshold: float
) -> pa.RecordBatch:
    ids, weights, bucket_ids = (
        batch[name].to_numpy() for name in ("id", "weight", "bucket")
    )
    vectors = unit_rows(as_matrix(batch["vector"], family.width))

    def get_match_mask(stored: slice, probes: slice) -> np.ndarray:
        different_ids = ids[stored, None] != ids[probes]
        return (vectors[stored] @ vectors[probes].T >= threshold) & different_ids

    # Most tiles contain only false-positive collisions. Rehash the vectors of the remaining tiles:
    # this gives the same buckets and is cheaper than shuffling the buckets with every vector.
    tiles = [tile for tile in tiles if get_match_mask(*tile).any()]
    buckets = np.zeros((len(ids), family.tables, NUM_PROBES), np.int64)
    if rows := [
        row for stored, probes in tiles for row in range(stored.start, probes.stop)
    ]:
        buckets[rows] = family.buckets(vectors[rows])

    link_counts = np.zeros(len(ids), np.int64)
    linked_ids = ids.copy()
    for stored, probes in tiles:
        stored_idx, probe_idx = np.nonzero(get_match_mask(stored, probes))
        tile = slice(stored.start, probes.stop)
        prefix_buckets = buckets[tile, : get_table_index(bucket_ids[tile.start]) + 1]
        stored_idx, probe_idx = _deduplicate_candidate_pairs(
            stored_idx, probe_idx + probes.start - tile.start, ids[tile], prefix_buckets
        )
        np.add.at(link_counts[tile], stored_idx, weights[tile][probe_idx])
        np.add.at(link_counts[tile], probe_idx, weights[tile][stored_idx])
        linked_ids[tile] = ids[tile][
            local_components(len(prefix_buckets), stored_idx, probe_idx)
        ]
    return pa.record_batch(
        {"id": ids, "links": link_counts, "linked": linked_ids}
    ).filter(link_counts > 0)


def _deduplicate_candidate_pairs(
    stored_idx: np.ndarray, probe_idx: np.ndarray, ids: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that collide only in the last hash table of `buckets`.

    If two vectors probe each other's home bucket, count the pair in that of the smaller id.
    """
    for table in range(buckets.shape[1] - 1):
        if not len(stored_idx):
            break
        stored_buckets = buckets[stored_idx, table]
        probe_buckets = buckets[probe_idx, table]
        is_new = ~probes_home_bucket(
            stored_buckets, probe_buckets
        ) & ~probes_home_bucket(probe_buckets, stored_buckets)
        stored_idx = stored_idx[is_new]
        probe_idx = probe_idx[is_new]
    keep_mask = (ids[stored_idx] < ids[probe_idx]) | ~probes_home_bucket(
        buckets[stored_idx, -1], buckets[probe_idx, -1]
    )
    return stored_idx[keep_mask], probe_idx[keep_mask]
