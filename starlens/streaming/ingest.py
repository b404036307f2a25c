"""Streaming ingestion of dump lines and credits.

Duplicates can arrive arbitrarily late, so keys are never evicted from Spark's state. Deduplication
never reads the output of earlier batches; only rows loaded by other jobs are scanned for matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.concurrency import map_concurrently, run_concurrently
from starlens.operators.frames import create_literal_df, union_all
from starlens.operators.joins import KeySample, split_lookup
from starlens.plans import dimensions, facts
from starlens.plans.changes import insert_absent
from starlens.plans.warehouse import built_in_run
from starlens.schemas import staged, star
from starlens.schemas.table import Table
from starlens.sources.dumps import REJECTED_LINES, Delivery
from starlens.sources.store import TableStore, TableView, Transaction
from starlens.streaming.batches import start_stream
from starlens.streaming.state import (
    add_to_running_totals,
    append_if_absent,
    deduplicate_stream,
)

DUMP_STREAM = "dump_lines"
CREDIT_STREAM = "credits"

LINE_COUNTS = Table(
    "lines_seen", {"dataset": "string", "data_lines": "bigint"}, key=("dataset",)
)


def ingest_dump_lines(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Insert valid lines with new keys into their staged tables, and quarantine invalid lines."""

    def apply_batch(batch_df: DataFrame, _: int, tx: Transaction) -> None:
        delivery = Delivery(batch_df.filter("NOT tally"))

        def insert_dataset(dataset: str) -> None:
            valid_df = delivery.good_rows(dataset)
            append_if_absent(tx, staged.DATASETS[dataset], valid_df, DUMP_STREAM)

        line_counts = batch_df.filter("tally").selectExpr(
            "dataset", "copies AS data_lines"
        )
        invalid = Delivery(
            delivery.lines.filter("bad").selectExpr("*", "explode(sequence(1, copies))")
        )
        run_concurrently(
            tx.spark,
            lambda: map_concurrently(tx.spark, insert_dataset, staged.DATASETS),
            lambda: tx.append(REJECTED_LINES, invalid.rejected()),
            lambda: tx.replace(
                LINE_COUNTS, add_to_running_totals(tx, LINE_COUNTS, line_counts)
            ),
        )

    # Emit each line twice: once to deduplicate by row key, and once for the batch's line count.
    # Invalid lines have no key, so they get a synthetic one unique to the line and the batch.
    batch_ts = "string(unix_micros(current_timestamp()))"
    dedup_key = f"coalesce(row_key, array({batch_ts}, string(line_id), file_name, string(line_no), line))"
    tagged_lines = (
        Delivery(lines)
        .keyed_lines()
        .selectExpr(
            "*", "row_key IS NULL AS bad", "explode(array(true, false)) AS tally"
        )
        .withColumn("row_key", F.expr(f"IF(tally, array({batch_ts}), {dedup_key})"))
    )
    deduplicated = deduplicate_stream(tagged_lines, ["dataset", "tally", "row_key"])
    return start_stream(
        DUMP_STREAM, deduplicated, store, apply_batch, interval, stateful=True
    )


def summarize_ingest(tables: TableView) -> DataFrame:
    """Count each dataset's lines by outcome. Assumes this stream is the store's only writer."""
    stored_counts = [
        {"dataset": dataset, "stored_rows": tables.row_count(table)}
        for dataset, table in staged.DATASETS.items()
    ]
    count_dfs = [
        create_literal_df(
            tables.spark, stored_counts, "dataset string, stored_rows bigint"
        ),
        tables.read_or_empty(LINE_COUNTS),
        tables.read_or_empty(REJECTED_LINES).selectExpr(
            "dataset", "1 AS rejected_lines"
        ),
    ]
    metric_columns = ("data_lines", "rejected_lines", "stored_rows")
    return (
        union_all(count_dfs)
        .groupBy("dataset")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
        .withColumn(
            "skipped_lines", F.expr("data_lines - rejected_lines - stored_rows")
        )
    )


def ingest_credits(
    credits: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Insert new roles and credit facts. The title and person dimensions must already be loaded.

    Rebuilding the warehouse drops the streamed credits, so the stream then reprocesses all input.
    """
    build_run = built_in_run(store, star.DIM_TITLE) or 1
    stream_name = CREDIT_STREAM if build_run == 1 else f"{CREDIT_STREAM}-{build_run}"

    def apply_batch(batch_df: DataFrame, _: int, tx: Transaction) -> None:
        insert_absent(tx, star.DIM_ROLE, dimensions.build_role_rows(batch_df))
        fact_df = facts.build_credit_facts(
            batch_df, facts.prefilter_dimensions(batch_df, tx).get
        )
        append_if_absent(tx, star.FACT_CREDITS, fact_df, stream_name)

    # Credits sharing a key are exact duplicates, so state holds only the key and no sort is needed.
    deduplicated = credits.dropDuplicates(list(staged.TITLE_PRINCIPALS.key))
    return start_stream(
        stream_name, deduplicated, store, apply_batch, interval, stateful=True
    )


def count_credits_per_category(tables: TableView) -> DataFrame:
    """Count `roles`, `fact_rows` and distinct `people` per category in the warehouse."""
    roles = tables.read_or_empty(star.DIM_ROLE).select("role_key", "category")
    fact_df = tables.read_or_empty(star.FACT_CREDITS).select("role_key", "person_key")
    categorised = split_lookup(
        fact_df, roles, ["role_key"], KeySample(fact_df, ["role_key"])
    )
    return (
        union_all([roles, categorised.drop("role_key")])
        .groupBy("category")
        .agg(
            F.expr("count(role_key) AS roles"),
            F.expr("count(person_key) AS fact_rows"),
            F.expr("count(DISTINCT person_key) AS people"),
        )
    )
