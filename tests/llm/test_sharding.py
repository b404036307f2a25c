import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from starlens.llm import queries
from starlens.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import columns


def compute_min_shard_capacity(sizes, num_shards):
    """Minimise the largest shard size over all contiguous splits using dynamic programming."""
    offsets = np.cumsum([0, *sizes])
    capacities = offsets
    for _ in range(num_shards - 1):
        capacities = [
            np.maximum(capacities, end - offsets)[:n].min()
            for n, end in enumerate(offsets, 1)
        ]
    return capacities[-1]


@pytest.mark.parametrize(
    ("shards", "spread", "hot_rows"), [(8, 63, 0), (8, 40, 200), (5, 12, 0), (1, 63, 0)]
)
def test_assign_shards_minimises_max_shard_size(spark, shards, spread, hot_rows):
    rng = Random(spread)
    groups = [rng.randrange(-(2**spread), 2**spread) for _ in range(400)]
    groups += groups[:50] + [groups[0]] * hot_rows
    sizes = [rng.randint(1, 1000) for _ in groups]
    df = columns(spark, doc_id=range(len(groups)), size=sizes, group=groups)
    assignments = collect_rows(
        assign_shards(df, shards), "shard", "slot", "group", "doc_id", "size"
    )
    assignments.sort()

    group_sizes = Counter()
    shard_sizes = Counter()
    slot_counts = Counter()
    for shard, slot, group, _, size in assignments:
        assert slot == slot_counts[shard]
        group_sizes[shard, group] += size
        shard_sizes[shard] += size
        slot_counts[shard] += 1
    assert [row[2:4] for row in assignments] == sorted(zip(groups, range(len(groups))))
    assert len(group_sizes) == len(set(groups)) and list(shard_sizes) == list(
        range(shards)
    )
    assert max(shard_sizes.values()) == compute_min_shard_capacity(
        list(group_sizes.values()), shards
    )


def test_duplicate_texts_share_a_shard_and_edge_case_rows_get_unique_slots(
    spark, tmp_path
):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng) for _ in range(30))] * 2
    documents = [*enumerate(texts), (0, None), (None, "no id")]
    rows = queries.balanced_shards(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    shards_by_checksum = defaultdict(set)
    for row in rows:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_checksum.values())


def test_write_shards_preserves_documents_with_fewer_groups_than_shards(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", enumerate(["a", "b", "a", "c"]))
    )
    write_shards(docs_df, str(tmp_path / "shards"), 8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(collect_rows(written_df, "document.*")) == collect_rows(docs_df)
    assert written_df.select("shard").distinct().count() == 3
