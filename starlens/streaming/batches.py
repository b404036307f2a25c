"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlens.schemas.table import Table
from starlens.session import DEFAULTS, STATE_STORE_SETTING
from starlens.sources.files import Folder
from starlens.sources.scratch import materialize, scratch_scope
from starlens.sources.store import TableStore, Transaction

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with the table's schema."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(table.ddl).options(**options)
    if Folder(spark, location).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, _, name = location.rpartition("/")
        location = f"{folder or '.'}/{{{name}}}"
    return reader.parquet(location)


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, int, Transaction], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a streaming query that runs `apply_batch` in one transaction per micro-batch.

    The batch ID is committed with the tables, and Spark's checkpoint is kept inside the store.
    A batch replayed after a restart is therefore skipped if it was already committed.

    Args:
        interval: Processing-time trigger interval, such as "1 minute". If omitted, the stream
            processes all available files and stops.
        stateful: Whether the rows come from a stateful operator, such as an aggregation. Unless
            the session configures a state store, state is kept on disk rather than on the heap.
    """
    if stateful and stream_df.sparkSession.conf.get(STATE_STORE_SETTING, None) is None:
        stream_df.sparkSession.conf.set(
            STATE_STORE_SETTING, DEFAULTS[STATE_STORE_SETTING]
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress(name)
        if last_committed_id is not None and batch_id < last_committed_id:
            raise RuntimeError(f"The checkpoint of {name} is older than its tables")
        if batch_id == last_committed_id:
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction() as tx:
            # Materialize a stateful batch, as it must be evaluated fully and only once.
            apply_batch(
                materialize(batch_df).rows if stateful else batch_df, batch_id, tx
            )
            tx.fold_small_loads()
            tx.fold_small_loads(label=name)
            tx.progress[name] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def await_all(*streams: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(timeout=1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()
