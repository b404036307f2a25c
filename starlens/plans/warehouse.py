"""Star schema builds: full rebuilds, resumable builds, and batched loads of the largest fact."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently, run_concurrently
from starlens.errors import ConstraintError
from starlens.operators.constraints import length_report, verify
from starlens.operators.frames import union_all
from starlens.operators.joins import repartition_by_size, with_unknown_flags
from starlens.operators.keys import with_dense_keys
from starlens.plans import dimensions, facts
from starlens.plans.waiting import write_side_tables
from starlens.schemas import source, star
from starlens.schemas.table import Table
from starlens.sources.files import compact_codec
from starlens.sources.scratch import materialize, scratch_scope
from starlens.sources.store import TableStore, TableView, Transaction
from starlens.sources.tables import SourceTables

log = logging.getLogger(__name__)

# One value-dependent aggregate per table, used to reconcile a build against its sources.
_CONTROL_TOTALS = {
    star.DIM_DATE: "sum(year)",
    star.DIM_PERSON: "count(birth_year)",
    star.DIM_ROLE: "count_if(job IS NULL)",
    star.DIM_TITLE: "count(parent_tconst)",
    star.FACT_RATINGS: "sum(num_votes)",
    star.FACT_CREDITS: "sum(principal_ordering)",
}


def rebuild(
    sources: SourceTables, store: TableStore, tables: Sequence[Table] = star.TABLES
) -> None:
    """Atomically replace the entire star schema with a fresh build of the given tables.

    Readers see the old warehouse until every table is written and validated, and keep seeing it if
    the build fails. A full build also writes the auxiliary tables that later deliveries need.
    """
    with begin_star_rebuild(store) as tx:
        _write_all(sources, tx, tables)
        jobs = [partial(verify, table, tx.read) for table in tables]
        if set(tables) == set(star.TABLES):
            jobs.append(partial(write_side_tables, sources, tx))
        run_concurrently(store.spark, *jobs)
        tx.progress.update({_step(table): store.run for table in tables})


def resume(
    sources: SourceTables, store: TableStore, tables: Sequence[Table] = star.TABLES
) -> None:
    """Build the tables that no previous run completed, committing each one separately.

    Each table is committed together with its checkpoint, so an interruption loses only the steps
    in progress, and the surrogate keys of completed dimensions never change.
    """

    def run_step(table: Table) -> None:
        if any(
            store.has(fact) for fact in star.FACTS if table in fact.references.values()
        ):
            raise ConstraintError(
                f"Building {table.name} would change keys that a fact uses"
            )
        with store.transaction() as tx:
            _write(table, sources, tx)
            verify(table, tx.read)
            tx.progress[_step(table)] = store.run

    for stage in _group_into_stages(
        [table for table in tables if built_in_run(store, table) is None]
    ):
        map_concurrently(store.spark, run_step, stage)


def load_credits_in_batches(
    sources: SourceTables, store: TableStore, num_batches: int = 4
) -> None:
    """Load the credits fact table in batches, so an interruption loses at most one batch.

    Credits are hash-partitioned by key, which balances the batches regardless of title skew and
    puts duplicates in the same batch. The partitions are materialized once, so each batch reads
    only its own rows. Each batch is committed with its label and row count, and the fact table is
    validated before the last commit. To resume, call again with the same sources and `num_batches`.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    fact = star.FACT_CREDITS
    labels = [
        f"batch {number} of {num_batches}" for number in range(1, num_batches + 1)
    ]
    completed = {load.label for load in store.loads(fact)}
    if not completed <= set(labels):
        raise ValueError(
            f"{fact.name} holds rows that weren't loaded in {num_batches} batches"
        )

    resume(sources, store, list(fact.references.values()))
    pending = [index for index, label in enumerate(labels) if label not in completed]
    batch_id = F.expr(f"pmod(xxhash64(tconst, ordering), {num_batches})")
    credits = sources[source.TITLE_PRINCIPALS].withColumn("batch", batch_id)
    with scratch_scope():
        batched_df = materialize(
            credits.filter(batch_id.isin(pending)), partition_by=["batch"]
        ).rows
        sample = facts.sample_join_keys(batched_df)
        for index in pending:
            with store.transaction() as tx:
                df = facts.build_credit_facts(
                    batched_df.filter(F.col("batch") == index), tx.read, sample
                )
                tx.append(fact, df, labels[index])
                if index == pending[-1]:
                    verify(fact, tx.read)
                    tx.progress[_step(fact)] = store.run


def build_star_rows(
    table: Table, sources: SourceTables, target: TableView
) -> DataFrame:
    """Build dimension rows with new surrogate keys, or fact rows with keys from `target`."""
    if table is star.FACT_RATINGS:
        return facts.build_rating_facts(sources[source.RATINGS], target)
    if table is star.FACT_CREDITS:
        return facts.build_credit_facts(sources[source.TITLE_PRINCIPALS], target.read)
    df = dimensions.build_dimension_rows(table, sources)
    return with_dense_keys(df, table.surrogate) if table.surrogate else df


def begin_star_rebuild(store: TableStore) -> AbstractContextManager[Transaction]:
    """Return a transaction that drops the old star schema and its dependent auxiliary tables."""
    names = (table.name for table in star.TABLES)
    return store.transaction(
        discarding=(*names, star.BRIDGE_PREFIX, star.DELIVERY_PREFIX)
    )


def build_scratch_star(
    spark: SparkSession, sources: SourceTables, tables: Sequence[Table] = star.TABLES
) -> TableStore:
    """Write star schema tables to a new scratch store, unvalidated, as one job's initial state."""
    store = TableStore(spark)
    with store.transaction() as tx:
        _write_all(sources, tx, tables)
    return store


def built_in_run(store: TableStore, table: Table) -> int | None:
    """Return the number of the run that completed the table, or None if no run has."""
    return store.progress(_step(table))


def create_views(tables: TableView, extra_tables: Sequence[Table] = ()) -> None:
    """Register the star schema tables and any existing `extra_tables` as same-named temp views."""
    for table in (*star.TABLES, *filter(tables.has, extra_tables)):
        tables.read(table).createOrReplaceTempView(table.name)


def warn_of_long_values(tables: TableView) -> None:
    """Warn about columns with values over their declared length. Values are not truncated."""
    constrained_dims = (table for table in star.DIMENSIONS if table.max_lengths)
    report = union_all(
        length_report(tables.read(table), table) for table in constrained_dims
    )
    for row in report.filter("too_long > 0").collect():
        log.warning("%s is limited to %d characters, but %d values have up to %d", *row)


def compute_control_totals(
    tables: TableView, subset: Sequence[Table] = star.TABLES
) -> DataFrame:
    """Compute each table's `row_count` and `control_total` from its written files."""
    return union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({_CONTROL_TOTALS[table]}, 0) AS control_total",
        )
        for table in subset
    )


def get_build_status(store: TableStore) -> DataFrame:
    """Return each build step with the run that completed it, its row count and its orphan count."""
    return union_all(
        _with_dangling_flag(store, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{step_no} AS step_no",
            f"int({built_in_run(store, table) or 'NULL'}) AS built_in_run",
            "count(*) AS row_count",
            "count_if(dangling) AS dangling_rows",
        )
        for step_no, table in enumerate(star.TABLES, start=1)
    )


def credits_per_title(tables: TableView) -> DataFrame:
    """Return control totals for each title in the credits fact table."""
    # Two distinct counts in one aggregate would shuffle every credit three times.
    [credits] = repartition_by_size(["title_key"], tables.read(star.FACT_CREDITS))
    rank_expr = "bigint(dense_rank() OVER (PARTITION BY title_key ORDER BY {0}_key)) AS {0}_rank"
    totals = (
        credits.selectExpr("*", rank_expr.format("person"), rank_expr.format("role"))
        .groupBy("title_key")
        .agg(
            F.expr("count(*) AS credits"),
            F.expr("max(person_rank) AS people"),
            F.expr("max(role_rank) AS roles"),
            F.expr("sum(principal_ordering) AS ordering_sum"),
        )
    )
    return facts.with_title_ids(totals, tables).drop("title_key")


def _group_into_stages(tables: Sequence[Table]) -> list[list[Table]]:
    """Group tables into stages: dimensions, then facts. Tables within a stage are independent."""
    return [
        [table for table in tables if table in kind]
        for kind in (star.DIMENSIONS, star.FACTS)
    ]


def _write_all(sources: SourceTables, tx: Transaction, tables: Sequence[Table]) -> None:
    """Write the dimensions first, then the facts that reference their keys."""
    for stage in _group_into_stages(tables):
        map_concurrently(tx.spark, lambda table: _write(table, sources, tx), stage)


def _write(table: Table, sources: SourceTables, tx: Transaction) -> None:
    with scratch_scope(compact_codec(tx.spark)):
        tx.replace(table, build_star_rows(table, sources, tx))


def _step(table: Table) -> str:
    return f"{table.name} built in run"


def _with_dangling_flag(tables: TableView, table: Table) -> DataFrame:
    dim_keys = {
        key: tables.read_or_empty(dim).select(key)
        for key, dim in table.references.items()
    }
    is_orphan = " OR ".join(f"unknown_{key}" for key in dim_keys) or "false"
    flagged_df = with_unknown_flags(
        tables.read_or_empty(table).select(*dim_keys), dim_keys
    )
    return flagged_df.selectExpr(f"{is_orphan} AS dangling")
