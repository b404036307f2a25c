"""Test that build status counts dangling rows in large tables without shuffling every fact key."""

from starlens.plans import warehouse
from starlens.schemas import star
from tests.comparison import collect_rows
from tests.tables import settings
from tests.work import shuffled

NUM_ROWS = 100_000


def test_dangling_rows_are_counted_without_shuffling_each_key(spark, store):
    with store.transaction() as tx:
        for key, table in star.FACT_CREDITS.references.items():
            keys_df = spark.range(3, NUM_ROWS).toDF(key)
            tx.append(
                table, keys_df.unionByName(table.empty(spark), allowMissingColumns=True)
            )
        credits_df = spark.range(NUM_ROWS).selectExpr("id", "id", "id", "1")
        tx.append(star.FACT_CREDITS, credits_df.toDF(*star.FACT_CREDITS.columns))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}), shuffled(
        spark
    ) as shuffle_metrics:
        dangling_counts = dict(
            collect_rows(
                warehouse.get_build_status(store), "table_name", "dangling_rows"
            )
        )
    assert dangling_counts[star.FACT_CREDITS.name] == 3
    assert shuffle_metrics["rows"] < NUM_ROWS / 4
