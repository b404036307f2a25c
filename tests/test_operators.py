from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.errors import ConstraintError
from starlens.functions.periods import century_of, decade_of
from starlens.functions.ratings import mean_rating
from starlens.operators.box_plot import box_plot
from starlens.operators.constraints import verify
from starlens.operators.keys import with_dense_keys
from starlens.operators.pairs import block_join_on_group, find_shared_groups
from starlens.operators.ranking import top_per_group
from starlens.operators.similar_sets import find_most_similar
from starlens.schemas import staged, star
from tests.comparison import get_max_partition_share, get_physical_plan, collect_rows
from tests.tables import NO_SKEW_MITIGATION_CONF, columns, make_df, settings


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_keys_are_dense_and_stable_for_any_partition_count(spark, partitions):
    df = spark.range(100, numPartitions=partitions).filter("id NOT BETWEEN 10 AND 69")
    keyed_df = with_dense_keys(df, "key", after=5)
    assert sorted(key for _, key in collect_rows(keyed_df)) == list(range(6, 46))
    assert set(collect_rows(keyed_df.filter("id > 80"))) <= set(collect_rows(keyed_df))
    assert "Exchange" not in get_physical_plan(keyed_df)


def test_mean_rating_rounds_only_once(spark):
    rows = [("low", 0.1)] * 50 + [("low", 0.0)] * 951 + [("none", None)]
    rows += [("half", -0.1)] + [("half", 0.0)] * 19
    means_df = (
        make_df(spark, staged.RATINGS, rows)
        .groupBy("tconst")
        .agg(mean_rating("averagerating"))
    )
    assert dict(collect_rows(means_df)) == {"low": 0.0, "none": None, "half": -0.01}


def test_years_round_down_to_decade_and_century(spark):
    periods_df = columns(spark, y=[1895, 2000, -1]).select(
        decade_of("y"), century_of("y")
    )
    assert collect_rows(periods_df) == [(1890, 1800), (2000, 2000), (-10, -100)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, ["side"], [F.desc("id")], 1)
    assert sorted(collect_rows(top_df)) == [(0, 98, 1), (1, 99, 1)]
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)


def test_box_plot_matches_numpy(spark):
    rng = Random(1)
    groups = {
        f"g{n}": [round(rng.gauss(60, 15)) for _ in range(n)] for n in (1, 2, 5, 400)
    }
    groups["on the fences"] = [20, 50, 60, 70, 100]
    rows = [(name, tenths / 10) for name, values in groups.items() for tenths in values]
    stats_df = box_plot(
        make_df(spark, staged.RATINGS, rows + [("g1", None)]), "tconst", "averagerating"
    )
    assert stats_df.count() == len(groups)
    for name, size, *stats, outlier_count in stats_df.collect():
        q1, median, q3 = np.percentile(groups[name], [25, 50, 75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in groups[name] if low <= value <= high]
        assert stats == [
            x / 10 for x in (q1, median, q3, low, high, min(inliers), max(inliers))
        ]
        assert (size, outlier_count) == (
            len(groups[name]),
            len(groups[name]) - len(inliers),
        )


@pytest.mark.parametrize(
    ("min_shared", "block_rows"), [(1, 2), (3, 1), (5, 3), (5, 99)]
)
def test_find_shared_groups_returns_all_groups_of_frequent_pairs(
    spark, min_shared, block_rows
):
    randrange = Random(2).randrange
    members = {(randrange(25), randrange(12), randrange(5) < 2) for _ in range(300)}
    all_pairs = {
        (a, b, g)
        for g, a, x in members
        for h, b, y in members
        if g == h and x and not y
    }
    pair_counts = Counter((a, b) for a, b, _ in all_pairs)

    df = columns(spark, **dict(zip(["group", "member", "leads"], zip(*members))))
    actual = collect_rows(
        find_shared_groups(df, min_shared, block_rows), "leader", "follower", "group"
    )
    assert len(actual) == len(set(actual))
    assert (
        set()
        < {row for row in all_pairs if pair_counts[row[:2]] >= min_shared}
        <= set(actual)
        <= all_pairs
    )


def test_large_group_is_not_expanded_into_all_pairs(spark):
    large_group_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS member", "id % 2 = 0 AS leads"
    )
    frequent_pair_df = spark.range(2, 10).selectExpr("id DIV 2", "id % 2", "id % 2 = 0")
    actual = collect_rows(
        find_shared_groups(large_group_df.union(frequent_pair_df), 5),
        "leader",
        "follower",
        "group",
    )
    assert sorted(actual) == [(0, 1, group) for group in range(5)]


def test_members_of_only_one_group_are_not_paired(spark):
    df = spark.range(12_000).selectExpr("id % 6 AS group", "id < 6000 AS leads", "id")
    members_df = df.selectExpr("group", "IF(leads, id DIV 6, id) AS member", "leads")
    assert find_shared_groups(members_df, 5).count() == 0


@pytest.mark.parametrize("sizes", [(50_000, 30), (30, 50_000)])
def test_block_join_avoids_skew_when_one_side_is_large(spark, sizes):
    left_df, right_df = (
        spark.range(n).selectExpr("0 AS group", f"id AS of_{n}") for n in sizes
    )
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        pairs_df = block_join_on_group(left_df, right_df)
        assert (
            pairs_df.count() == 1_500_000 and get_max_partition_share(pairs_df) < 0.25
        )


@pytest.mark.parametrize(("top", "min_shared"), [(2, 2), (5, 1), (3, 3)])
def test_find_most_similar_matches_brute_force_jaccard(spark, top, min_shared):
    rng = Random(top)
    sets = [{n for n in range(40) if rng.random() < 1.5 / (n + 2)} for _ in range(300)]
    sets += [set(range(100)), set(range(1, 100))]
    expected = []
    for i, left_set in enumerate(sets):
        overlaps = (
            (j, len(left_set & right_set)) for j, right_set in enumerate(sets) if j != i
        )
        scored = (
            (-n / len(left_set | sets[j]), j, n) for j, n in overlaps if n >= min_shared
        )
        top_matches = sorted(scored)[:top]
        expected += [
            (i, j, n, -neg_score, rank)
            for rank, (neg_score, j, n) in enumerate(top_matches, 1)
        ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    members_df = columns(spark, **dict(zip(["set", "element"], zip(*rows))))
    assert sorted(
        collect_rows(find_most_similar(members_df, top, min_shared))
    ) == sorted(expected)


def test_find_most_similar_avoids_all_pairs_when_all_sets_overlap(spark):
    members_df = spark.range(50_000).selectExpr(
        "id AS set", "explode(array(-1, -2, id)) AS element"
    )
    match_counts_df = find_most_similar(members_df, 2, 2).groupBy("other").count()
    assert dict(collect_rows(match_counts_df)) == {0: 49_999, 1: 49_999, 2: 2}


@pytest.mark.parametrize(
    ("fact_rows", "complaint"),
    [
        ([(1, 2000), (1, 2000)], r"1 repeated values of \(title_key\)"),
        ([(1, None)], "1 rows with a null"),
        ([(1, 2000), (2, 2000)], "1 values of title_key that dim_title lacks"),
    ],
)
def test_verify_reports_violated_constraint(spark, fact_rows, complaint):
    table_rows = {
        star.FACT_RATINGS: fact_rows,
        star.DIM_TITLE: [(1, "tx1")],
        star.DIM_DATE: [(2000,)],
    }
    with pytest.raises(ConstraintError, match=complaint):
        verify(
            star.FACT_RATINGS, lambda table: make_df(spark, table, table_rows[table])
        )


def test_verify_detects_duplicate_surrogate_key(spark):
    people_df = make_df(spark, star.DIM_PERSON, [(1, "nx1"), (1, "nx2")])
    with pytest.raises(ConstraintError, match="person_key"):
        verify(star.DIM_PERSON, lambda _: people_df)
