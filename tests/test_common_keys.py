"""Test that rows matching a small subset of a large table are joined without a shuffle."""

import pytest

from starlens.operators.joins import KeySample, split_lookup
from starlens.reports.catalogue import WarehouseCatalogue
from starlens.schemas import star
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import settings
from tests.work import shuffled

NUM_ROWS = 20_000


def assert_thousand_key_lookup(spark):
    df = spark.range(NUM_ROWS).selectExpr("id", "nullif(id % 1000, 0) AS key")
    lookup_df = spark.range(900).selectExpr("nullif(id, 0) AS key", "-id AS value")
    joined_df = split_lookup(
        df, lookup_df, ["key"], KeySample(df, ["key"]), null_safe=True
    )
    expected = [(n, -(n % 1000)) for n in range(NUM_ROWS) if n % 1000 < 900]
    assert sorted(collect_rows(joined_df, "id", "value")) == expected


def test_keys_that_are_common_but_not_hot_skip_the_shuffle(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("starlens.operators.joins.PROBE_FRACTION", 0.5)
    with shuffled(spark) as shuffle_metrics:
        assert_thousand_key_lookup(spark)
    assert shuffle_metrics["rows"] < NUM_ROWS / 3


@pytest.mark.parametrize("bound", ["COMMON_KEYS", "COMMON_BYTES"])
def test_keys_over_broadcast_limit_are_still_joined(
    spark, nothing_is_small, monkeypatch, bound
):
    monkeypatch.setattr(f"starlens.operators.joins.{bound}", 10)
    assert_thousand_key_lookup(spark)


def test_credits_are_filtered_by_category_before_shuffle(spark, store):
    ids_df = spark.range(NUM_ROWS)
    roles_df = ids_df.selectExpr(
        "id", "IF(id < 50, 'director', 'actor')", "NULL", "string(id)"
    )
    credits_df = ids_df.selectExpr("id", "id", "id", "1")
    with store.transaction() as tx:
        tx.append(star.DIM_ROLE, roles_df.toDF(*star.DIM_ROLE.columns))
        tx.append(star.FACT_CREDITS, credits_df.toDF(*star.FACT_CREDITS.columns))
    catalogue = WarehouseCatalogue(store)
    titles_df = ids_df.toDF("title_key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffled(
        spark
    ) as shuffle_metrics:
        director_credits_df = catalogue.categorised_credits_in(titles_df, "director")
        actual = collect_rows(director_credits_df, "title_key", "category")
    assert_same_rows(actual, [(n, "director") for n in range(50)])
    assert shuffle_metrics["rows"] < 1.1 * NUM_ROWS
