import pytest
from pyspark.sql import functions as F

from starlens.operators.joins import (
    HotKeys,
    null_safe_anti_join,
    lookup,
    prefilter_by_keys,
    with_unknown_flags,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import columns, settings

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third are duplicates with key 7, and another third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=60).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(4000).selectExpr("nullif(id, 0) AS key", "id + 1 AS looked_up")


def test_hot_key_detection_includes_null_keys(skewed):
    assert len(HotKeys.of(skewed, ["key"]).hashes) == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_unsalted_join(
    skewed, table, nothing_is_small, how, null_safe
):
    right_df = table.withColumnRenamed("key", "other")
    unsalted_df = skewed.join(
        right_df, F.expr("key <=> other" if null_safe else "key = other"), how
    )
    salted_df = lookup(skewed, table, "key", how, null_safe=null_safe)
    assert salted_df.columns == unsalted_df.drop("other").columns
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert collect_rows(salted_df.selectExpr(*checksum_exprs)) == collect_rows(
        unsalted_df.drop("other").selectExpr(*checksum_exprs)
    )


def test_lookup_spreads_hot_keys_across_partitions(
    spark, skewed, table, nothing_is_small
):
    conf = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        joined_df = lookup(skewed, table, "key", "left")
        partition_sizes = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < NUM_ROWS / 10


def test_salting_is_deterministic_when_retry_reorders_rows(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    reordered_df = skewed.sortWithinPartitions(F.desc("value"))
    assert_same_rows(
        collect_rows(hot_keys.spread(reordered_df)),
        collect_rows(hot_keys.spread(skewed)),
    )


def test_lookup_broadcasts_only_within_threshold(spark, skewed, table):
    def get_join_plan(threshold):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            return get_physical_plan(lookup(skewed, table, "key"))

    assert "BroadcastHashJoin" in get_join_plan("1m")
    assert "ShuffledHashJoin" in get_join_plan("20k")
    assert "SortMergeJoin" in get_join_plan("1k")


def test_lookup_rejects_join_types_incompatible_with_salting(skewed, table):
    with pytest.raises(ValueError):
        lookup(skewed, table, "key", "full")


def test_prefilter_keeps_matching_keys_of_large_table(spark, table):
    keys_df = columns(spark, key=[5, 5, None])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            collect_rows(prefilter_by_keys(table, keys_df, ["key"])),
            [(5, 6), (None, 1)],
        )


def test_prefilter_with_many_keys_avoids_shuffle(spark, table, nothing_is_small):
    keys_df = spark.range(0, 4000, 10).selectExpr("int(nullif(id, 0)) AS key")
    filtered_df = prefilter_by_keys(table, keys_df, ["key"])
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        keys_df.subtract(filtered_df.select("key")).isEmpty()
        and filtered_df.count() < 420
    )


def test_null_safe_anti_join_matches_null_keys(spark):
    existing_df = columns(spark, a=["x", None], b=[None, "y"])
    incoming_df = columns(spark, a=["x", None, "y", "x"], b=[None, "y", None, ""])
    assert_same_rows(
        collect_rows(null_safe_anti_join(incoming_df, existing_df, ["a", "b"])),
        [("y", None), ("x", "")],
    )


@pytest.mark.parametrize("threshold", ["1m", "1k", "-1"])
def test_unknown_flags_are_independent_of_broadcast_threshold(spark, threshold):
    df = columns(spark, a=[1, 1, -1, None], b=[2, -2, 2, 2])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_df = with_unknown_flags(df, dict.fromkeys("ab", spark.range(1000)))
        actual = collect_rows(flagged_df, "a", "unknown_a", "unknown_b")
    expected = [
        (1, False, False),
        (1, False, True),
        (-1, True, False),
        (None, True, False),
    ]
    assert_same_rows(actual, expected)
