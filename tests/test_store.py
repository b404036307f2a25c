from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.errors import MissingInputError
from starlens.schemas import source, staged
from starlens.schemas.table import Table
from starlens.sources.scratch import materialize, scratch_location
from tests.comparison import collect_rows
from tests.tables import columns, reopen_store

LEFT = Table("left", {"id": "bigint", "name": "string"})
RIGHT = Table("right", {"id": "bigint"})


def test_columns_are_matched_by_name(spark, store):
    with store.transaction() as tx:
        load = tx.append(LEFT, columns(spark, name=["a"], other=[0], id=[1]))
    assert load.rows == 1
    assert collect_rows(reopen_store(store).read(LEFT)) == [(1, "a")]


def test_uncommitted_writes_are_visible_only_within_transaction(spark, store):
    with store.transaction() as tx:
        tx.append(RIGHT, spark.range(3))
        assert tx.read(RIGHT).count() == 3
        assert not store.has(RIGHT) and not reopen_store(store).has(RIGHT)
    assert store.row_count(RIGHT) == 3


def test_failed_write_rolls_back_all_tables(spark, store):
    with store.transaction() as tx:
        tx.append(RIGHT, spark.range(3))
    with pytest.raises(Exception, match="broken row"), store.transaction() as tx:
        tx.replace(RIGHT, spark.range(100))
        tx.append(LEFT, spark.range(9).withColumn("name", F.raise_error("broken row")))
    assert reopen_store(store).read(RIGHT).count() == 3
    assert not reopen_store(store).has(LEFT)


def test_replace_can_read_from_target_table(spark, store):
    with store.transaction() as tx:
        first_load = tx.append(RIGHT, spark.range(4))
    snapshot_df = store.read(RIGHT)
    with store.transaction() as tx:
        tx.replace(RIGHT, tx.read(RIGHT).filter("id > 1"))
    assert sorted(collect_rows(store.read(RIGHT))) == [(2,), (3,)]
    assert snapshot_df.count() == 4
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(first_load.folder).name
    ]


def test_discarding_drops_only_matching_tables_and_progress(spark, store):
    with store.transaction() as tx:
        tx.append(LEFT, LEFT.empty(spark))
        tx.append(RIGHT, spark.range(1))
        tx.progress.update({"left job": 1, "right job": 2})
    with store.transaction(discarding=("left",)) as tx:
        assert not tx.has(LEFT) and store.has(LEFT)
    assert not store.has(LEFT) and store.has(RIGHT)
    assert (store.progress("left job"), store.progress("right job")) == (None, 2)


def test_concurrent_transactions_on_same_store_all_commit(spark, store):
    def append_rows(num_rows):
        with store.transaction() as tx:
            tx.append(RIGHT, spark.range(num_rows))

    map_concurrently(spark, append_rows, [1, 2, 4])
    assert reopen_store(store).read(RIGHT).count() == 7


def test_stale_writer_is_rejected_to_prevent_lost_update(spark, store):
    stale_store = reopen_store(store)
    with store.transaction() as tx:
        tx.append(RIGHT, spark.range(1))
    with pytest.raises(FileExistsError), stale_store.transaction() as tx:
        tx.append(RIGHT, spark.range(5))
    assert reopen_store(store).row_count(RIGHT) == 1


def test_missing_table_raises_unless_using_read_or_empty(store):
    with pytest.raises(MissingInputError):
        store.read(LEFT)
    assert store.read_or_empty(LEFT).dtypes == [("id", "bigint"), ("name", "string")]


def test_read_rejects_mismatched_column_names(spark, store):
    with store.transaction() as tx:
        tx.append(source.RATINGS, source.RATINGS.empty(spark))
    with pytest.raises(MissingInputError):
        store.read(staged.RATINGS)


def test_materialize_writes_to_checkpoint_dir(spark):
    df, row_count = materialize(spark.range(5))
    assert row_count == 5
    checkpoint_dir_name = Path(spark.sparkContext.getCheckpointDir()).name
    assert all(checkpoint_dir_name in file for file in df.inputFiles())


def test_scratch_location_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch_location(spark, "rows")
