"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starlens.plans import warehouse
from starlens.plans.sql import BUILD_DIM_TITLE
from starlens.schemas import staged, star
from starlens.schemas.table import Table
from starlens.streaming import queries, ratings, sql
from starlens.streaming.batches import read_parquet_stream, await_all, start_stream
from starlens.streaming.state import append_versions, get_latest_versions
from tests.comparison import assert_matches_sql, collect_rows
from tests.tables import columns, reopen_store, write_parquet_file


def append_crew(batch, batch_id, tx):
    tx.append(staged.CREW, batch)


def delete_checkpoint_commit(store, stream_name, batch_id):
    """Simulate a crash between committing a batch to the store and Spark's checkpoint commit."""
    for commit_file in Path(store.location, "_streams", stream_name, "commits").glob(
        f"*{batch_id}*"
    ):
        commit_file.unlink()


def test_micro_batch_loads_are_compacted(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("starlens.sources.store.MAX_LOADS", 2)
    for part in range(5):
        write_parquet_file(
            tmp_path / "arrivals" / f"{part}.parquet", staged.CREW, [(f"tx{part}",)]
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "arrivals"), staged.CREW, files_per_batch=1
    )
    start_stream("crew", stream_df, store, append_crew).awaitTermination()
    assert len(store.loads(staged.CREW)) == 2
    assert sorted(collect_rows(store.read(staged.CREW), "tconst")) == [
        (f"tx{n}",) for n in range(5)
    ]


def test_streaming_does_not_duplicate_batch_loaded_credits(
    spark, sources, store, awkward_dir, nothing_is_small
):
    warehouse.rebuild(sources, store)
    expected_count = store.row_count(star.FACT_CREDITS)
    queries.stream_credit_facts(spark, awkward_dir, store.location)
    assert reopen_store(store).row_count(star.FACT_CREDITS) == expected_count


def test_streaming_builds_dimensions_and_backfills_facts_after_rebuild(
    spark, sources, store, awkward_dir
):
    queries.stream_credit_facts(spark, awkward_dir, store.location)
    assert_matches_sql(
        reopen_store(store).read(star.DIM_TITLE), BUILD_DIM_TITLE, awkward_dir
    )
    warehouse.rebuild(sources, reopen_store(store), [star.DIM_TITLE, star.DIM_PERSON])
    backfilled_df = queries.stream_credit_facts(spark, awkward_dir, store.location)
    assert_matches_sql(backfilled_df, sql.STREAM_CREDIT_FACTS, awkward_dir)


def test_reads_late_arriving_file_with_old_mtime(spark, store, tmp_path):
    for part, mtime in enumerate([1_800_000_000, 1_000_000_000]):
        path = tmp_path / "arrivals" / f"{part}.parquet"
        write_parquet_file(path, staged.CREW, [(f"tx{part}",)])
        os.utime(path, (mtime, mtime))
        stream_df = read_parquet_stream(spark, str(path.parent), staged.CREW)
        start_stream("crew", stream_df, store, append_crew).awaitTermination()
    assert store.row_count(staged.CREW) == 2


def test_stream_failure_stops_concurrent_streams(spark, store, tmp_path):
    def fail_batch(batch, batch_id, tx):
        raise RuntimeError("no luck")

    write_parquet_file(tmp_path / "arrivals" / "0.parquet", staged.CREW, [("tx1",)])
    stream_df = read_parquet_stream(spark, str(tmp_path / "arrivals"), staged.CREW)
    healthy_query = start_stream("crew", stream_df, store, append_crew, "1 second")
    with pytest.raises(StreamingQueryException, match="no luck"):
        await_all(
            healthy_query,
            start_stream("failing", stream_df, store, fail_batch, "1 second"),
        )
    assert not healthy_query.isActive


def test_compacts_stale_versions_once_they_dominate_the_table(spark, store):
    table = Table("versions", {"id": "bigint", "batch_id": "bigint"}, key=("id",))
    row_counts = []
    for batch_id, ids in enumerate([[1, 2, 3], [1, 2], [1, 4]]):
        with store.transaction() as tx:
            append_versions(tx, table, columns(spark, id=ids), batch_id)
        row_counts.append(store.row_count(table))
    assert row_counts == [3, 5, 4]
    assert dict(collect_rows(get_latest_versions(store, table))) == {
        1: 2,
        2: 1,
        3: 0,
        4: 2,
    }
