from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starlens.llm import embedding_duplicates, neighbours, queries
from starlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from starlens.llm.cross_polytope import apply_hadamard_transform
from starlens.llm.embedding_duplicates import find_embedding_duplicates
from starlens.llm.list_search import Points, bundle_list_ids, search
from starlens.llm.neighbours import build_index, nearest_neighbours
from starlens.llm.tiles import assign_tiles
from starlens.llm.vectors import unit_rows
from tests.comparison import collect_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    make_corpus_df,
    brute_force_connected_components,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import columns


def make_embeddings_df(spark, vectors):
    return with_conflicting_columns(
        make_corpus_df(spark, "embeddings", enumerate(vectors))
    )


def compute_recall(results, vectors, query_ids):
    """Return recall@20 against an exact search. Also validate scores and rank order."""
    vectors = np.array(vectors, np.float32).astype(float)
    hits = 0
    assert Counter(row.query_id for row in results) == dict.fromkeys(query_ids, 20)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :20
        ]
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, 21))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == pytest.approx(
            [scores[row.vec_id] for row in query_results]
        )
        hits += len({row.vec_id for row in query_results}.intersection(nearest_ids))
    return hits / len(results)


def test_each_stored_and_probe_row_pair_shares_one_bounded_tile(
    spark, nothing_is_small
):
    ids = range(400)
    is_stored = [n % 2 == 0 for n in ids]
    clique_ids = [n % 3 for n in ids]
    df = columns(
        spark,
        id=ids,
        bucket=[n // 399 for n in ids],
        stored=is_stored,
        clique=clique_ids,
    )
    tiles = {}
    for tile, id in collect_rows(assign_tiles(df, block_rows=20), "tile", "id"):
        tiles.setdefault(tile, []).append(id)

    def get_candidate_pairs(members):
        return [
            (a, b)
            for a in members
            for b in members
            if is_stored[a] and not is_stored[b]
        ]

    expected = [
        (a, b)
        for a, b in get_candidate_pairs(ids[:399])
        if clique_ids[a] != clique_ids[b] or not clique_ids[a]
    ]
    assert (
        sorted(
            pair for members in tiles.values() for pair in get_candidate_pairs(members)
        )
        == expected
    )
    assert max(map(len, tiles.values())) <= 60


def test_neighbours_meet_recall_target_on_large_dataset(spark, large_dir):
    vectors = [
        v
        for _, v in sorted(stored_rows(large_dir, "embeddings", "vec_id", "embedding"))
    ]
    results = queries.embedding_neighbours(spark, large_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20)) >= 0.95


def test_neighbours_rank_by_inner_product_with_clusters_and_duplicates(
    spark, nothing_is_small
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 2000)]
    vectors = (vectors + 0.4 * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 3, (2000, 1)
    )
    vectors = rng.permutation([*vectors, *[2 * vectors[0]] * 1000])
    embeddings_df = make_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, sample_values=16 * 1500)
    assert index.postings.count() == 3000
    results = nearest_neighbours(
        index, embeddings_df.filter("vec_id % 5 = 0"), block_rows=64
    ).collect()
    assert compute_recall(results, vectors, range(0, 3000, 5)) >= 0.93


def test_search_excludes_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [2]),
        (3, [-1, 5]),
        (None, [9, 9]),
    ]
    embeddings_df = make_corpus_df(
        spark, "embeddings", [*rows, *enumerate(INVALID_VECTORS, 10)]
    )
    queries_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = nearest_neighbours(build_index(embeddings_df), queries_df)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_bundle_size_and_duplicate_rows_do_not_affect_results(spark, monkeypatch):
    embeddings_df = make_embeddings_df(
        spark, np.random.default_rng(4).normal(size=(200, 8))
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    with_duplicates = collect_rows(
        nearest_neighbours(build_index(embeddings_df.union(embeddings_df)), queries_df)
    )
    monkeypatch.setattr(neighbours, "MAX_BUNDLE_LISTS", 1)
    assert sorted(with_duplicates) == sorted(
        collect_rows(nearest_neighbours(build_index(embeddings_df), queries_df))
    )


def test_list_ids_are_encoded_as_bundle_bitmasks():
    actual = bundle_list_ids(pa.array([[5, 0, 4, 2], [], [4], [125]]), 4).to_pylist()
    actual = [[tuple(entry.values()) for entry in row] for row in actual]
    assert actual == [[(0, 0b101), (1, 0b11)], [], [(1, 0b1)], [(31, 0b10)]]


def test_search_returns_exact_top_k_within_probed_lists():
    rng = np.random.default_rng(5)
    list_masks = np.bitwise_or.reduce(1 << rng.integers(0, 63, (2, 1500)))
    points = Points(
        np.arange(1500), rng.integers(-3, 4, (1500, 4)).astype(float), list_masks
    )
    expected = []
    for query_id, vector, query_mask in zip(*points):
        candidate_ids = np.flatnonzero(
            ((list_masks & query_mask) != 0) & (points.ids != query_id)
        )
        top_k = sorted(zip(-points.vectors[candidate_ids] @ vector, candidate_ids))[:5]
        expected += [(query_id, id, -score) for score, id in top_k]
    assert [
        tuple(row.values()) for row in search(points, points, 5).to_pylist()
    ] == expected


def test_centroids_are_balanced_and_graph_search_meets_recall_target():
    rng = np.random.default_rng(1)
    points = unit_rows(
        np.vstack([rng.normal(centre, size=(4000, 8)) for centre in (0, 3)])
    )
    centroids = fit_balanced_centroids(points, 400)
    assert np.bincount((points @ centroids.T).argmax(axis=1)).max() <= 3 * 20
    query_indices, centroid_ids, _ = CentroidGraph(centroids, np.arange(400)).search(
        points[::80], 4, ratio=1.3
    )
    distances = np.linalg.norm(points[::80, None] - centroids, axis=2)
    expected = np.argwhere(distances <= 1.3 * distances.min(axis=1, keepdims=True))
    assert len(
        {*zip(query_indices, centroid_ids)} & {*map(tuple, expected)}
    ) >= 0.98 * len(expected)
    assert len(query_indices) < 0.05 * distances.size


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    transformed = np.eye(8)
    apply_hadamard_transform(transformed)
    assert (transformed == np.kron(h2, np.kron(h2, h2))).all()


@pytest.mark.parametrize("centre_sample", [0, embedding_duplicates.CENTRE_SAMPLE])
def test_duplicates_match_brute_force_with_and_without_cliques(
    spark, monkeypatch, centre_sample
):
    monkeypatch.setattr(embedding_duplicates, "CENTRE_SAMPLE", centre_sample)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(150, 48))
    cluster = base_vectors[0] + rng.uniform(0.02, 0.25, (150, 1)) * rng.normal(
        size=(150, 48)
    )
    chain = base_vectors[1] + np.cumsum(0.2 * rng.normal(size=(30, 48)), axis=0)
    vectors = rng.permutation(
        [*base_vectors, *cluster, *chain, *cluster[:20], *3 * base_vectors[:9]]
    )
    unit_vectors = unit_rows(vectors.astype(np.float32).astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = range(len(vectors))
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors), recall=0.99999, block_rows=32
    )
    _, degrees, component_ids = map(np.array, zip(*sorted(collect_rows(result_df))))
    missed_edges = adjacency.sum(axis=1) - 1 - degrees
    assert missed_edges.min() == 0 and missed_edges.sum() <= 0.001 * degrees.sum()
    assert component_ids.tolist() == brute_force_connected_components(ids, adjacency)


def test_pairs_match_just_above_cosine_threshold_but_not_below(spark):
    base_vectors, noise = map(
        unit_rows, np.random.default_rng(3).normal(size=(2, 600, 64))
    )
    orthogonal = unit_rows(
        noise - base_vectors * (base_vectors * noise).sum(axis=1, keepdims=True)
    )
    cosine = np.repeat([0.9501, 0.9499], 300)[:, None]
    vectors = [
        *base_vectors,
        *(cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal),
    ]
    degrees = [
        n
        for _, n, _ in sorted(
            collect_rows(find_embedding_duplicates(make_embeddings_df(spark, vectors)))
        )
    ]
    assert sum(degrees[:300]) >= 297 and not any(degrees[300:600])


def test_invalid_vectors_form_singleton_components(spark, tmp_path):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1, 2]),
        (21, [2, 4, 0]),
        (21, [2, 4, 0]),
    ]
    result_df = queries.embedding_duplicates(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    singletons = [(n, 0, n, True) for n in range(2 * len(INVALID_VECTORS))]
    assert sorted(collect_rows(result_df)) == [
        *singletons,
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
