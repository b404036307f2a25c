"""Test set similarity search for shuffle volume and for sets too large to fit in one row."""

from random import Random

from starlens.operators.similar_sets import find_most_similar
from tests.comparison import collect_rows
from tests.tables import columns
from tests.work import shuffled


def test_pairs_below_min_overlap_are_not_shuffled(spark, nothing_is_small):
    members_df = spark.range(3600).selectExpr(
        "id AS set",
        "explode(transform(sequence(0, 6), n -> 61 * n + (id % 61 + id DIV 61 * n) % 61)) element",
    )
    with shuffled(spark) as metrics:
        assert find_most_similar(members_df, 15, 2).collect() == []
    assert metrics["rows"] < 20 * members_df.count()


def test_similarity_is_exact_for_large_sets(spark):
    rng = Random(0)
    sets = [set(rng.sample(range(12), 4)) for _ in range(60)]
    sets += [set(range(400)), set(range(2, 300)), {298, 299, 399}]
    expected = []
    for i, left_set in enumerate(sets):
        overlaps = (
            (j, len(left_set & right_set)) for j, right_set in enumerate(sets) if j != i
        )
        top_matches = sorted(
            (-n / len(left_set | sets[j]), j, n) for j, n in overlaps if n > 1
        )[:3]
        expected += [
            (i, j, n, -neg_score, rank)
            for rank, (neg_score, j, n) in enumerate(top_matches, 1)
        ]
    set_ids, elements = zip(
        *((set_id, x) for set_id, members in enumerate(sets) for x in members)
    )
    matches_df = find_most_similar(columns(spark, set=set_ids, element=elements), 3, 2)
    assert sorted(collect_rows(matches_df)) == sorted(expected)
