import re
from random import Random

import numpy as np
import pytest
import xxhash

from starlens.llm import queries
from starlens.llm.simhash import (
    find_similar_pairs,
    find_simhash_duplicates,
    remove_near_duplicates,
)
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    brute_force_connected_components,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import columns


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def compute_hamming_distances(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def test_duplicate_groups_match_brute_force(spark, tmp_path, nothing_is_small):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "ONE", *(generate_prose(rng) for _ in range(10))]
    words = generate_prose(rng, 600).split()
    for _ in range(60):
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words)] * rng.randint(1, 2)
    ids = rng.sample(range(-50, 1000), len(texts))
    fingerprints = [compute_reference_simhash(text) for text in texts]
    component_ids = brute_force_connected_components(
        ids, compute_hamming_distances(fingerprints) <= 2
    )
    assert 1 < len(set(component_ids)) < len(set(fingerprints)) - 10

    result_df = queries.simhash_duplicates(
        spark, write_corpus(tmp_path, documents=zip(ids, texts))
    )
    assert sorted(collect_rows(result_df)) == sorted(
        zip(ids, (f"{fp:016x}" for fp in fingerprints), component_ids)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 64), (1, 64), (2, 3), (3, 20), (4, 400)]
)
def test_finds_all_similar_pairs_even_in_oversized_buckets(
    spark, distance, bucket_limit
):
    rng = Random(distance)
    fingerprints = {0, 2**64 - 1}
    for _ in range(200):
        flipped_bits = rng.sample([*range(0, 64, 5), 31, 32, 63], rng.randint(0, 4))
        fingerprints.add(0x9E3779B97F4A7C15 ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = np.array(sorted(fingerprints), np.uint64)
    df = columns(
        spark, id=range(len(fingerprints)), fingerprint=fingerprints.view(np.int64)
    )
    expected = np.argwhere(
        np.triu(compute_hamming_distances(fingerprints) <= distance, 1)
    ).tolist()
    pairs_df = find_similar_pairs(df, distance, bucket_limit).distinct()
    assert sorted(map(list, collect_rows(pairs_df))) == expected


def test_pair_with_matching_segment_is_emitted_once(spark):
    df = columns(spark, id=[1, 2], fingerprint=[0, 1 << 40])
    assert collect_rows(find_similar_pairs(df)) == [(1, 2)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (3, "A  B c"),
        (3, "A  B c"),
        (5, None),
        (6, ""),
        (None, "no id at all"),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    components = collect_rows(
        find_simhash_duplicates(docs_df), "doc_id", "component_id"
    )
    assert sorted(components, key=str) == [
        (3, 3),
        (3, 3),
        (5, 5),
        (6, 5),
        (7, 3),
        (None, None),
    ]
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text", "id")) == [
        (3, "A  B c", "id"),
        (5, None, "id"),
    ]
