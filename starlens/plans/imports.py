"""Import raw dump lines into staged tables."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.errors import ReconciliationError
from starlens.operators.frames import create_literal_df, union_all
from starlens.operators.joins import lookup
from starlens.schemas import staged
from starlens.schemas.table import Table
from starlens.sources.dumps import REJECTED_LINES, Delivery
from starlens.sources.store import TableStore, TableView
from starlens.sources.tables import to_source_table

log = logging.getLogger(__name__)

IMPORT_SUMMARY = Table(
    "import_summary",
    {
        "dataset": "string",
        "files": "bigint",
        "data_lines": "bigint",
        "loaded_rows": "bigint",
        "rejected_lines": "bigint",
        "null_values": "bigint",
    },
)

IMPORTED_FILES = Table(
    "imported_files",
    {
        "dataset": "string",
        "file_name": "string",
        "status": "string",
        "data_lines": "bigint",
        "first_bad_line": "bigint",
    },
    key=("dataset", "file_name"),
)


class LineCounts(NamedTuple):
    loaded: int
    not_loaded: int


def load_dump(
    delivery: Delivery,
    dataset: str,
    store: TableStore,
    source_table: Table | None = None,
) -> LineCounts:
    """Overwrite a dataset's staged table with its valid lines in a single pass.

    If `source_table` is given, the rows are converted and written to that table instead.
    """
    observation = Observation()
    lines = delivery.data_lines(dataset).observe(
        observation, F.expr("count(*) AS lines")
    )
    valid_df = Delivery(lines).good_rows(dataset)
    with store.transaction() as tx:
        if source_table:
            load = tx.replace(source_table, to_source_table(valid_df, source_table))
        else:
            load = tx.replace(staged.DATASETS[dataset], valid_df)
    counts = LineCounts(load.rows, observation.get["lines"] - load.rows)
    log.info("%s: %d lines loaded, %d not loaded", dataset, *counts)
    return counts


def import_dumps(delivery: Delivery, store: TableStore) -> DataFrame:
    """Overwrite the seven staged tables with a delivery's valid lines and quarantine the rest.

    Commits only if each dataset's loaded and rejected rows, read back from the written files, add
    up to its data line count. Returns these counts, which are also stored in `import_summary`.
    Fails if files were skipped (possibly misnamed dumps) and a populated table would become empty.
    """
    outputs = {
        table: delivery.good_rows(name) for name, table in staged.DATASETS.items()
    }
    outputs[REJECTED_LINES] = delivery.rejected()
    with store.transaction() as tx:
        map_concurrently(
            store.spark, lambda table: tx.replace(table, outputs[table]), outputs
        )
        tx.replace(IMPORT_SUMMARY, _summarize(delivery, tx))
        mismatched_df = tx.read(IMPORT_SUMMARY).filter(
            "data_lines != loaded_rows + rejected_lines"
        )
        if mismatches := mismatched_df.collect():
            raise ReconciliationError(f"Lines were lost or doubled: {mismatches}")
        for table in staged.DATASETS.values():
            if (
                delivery.skipped_files
                and store.row_count(table)
                and not tx.row_count(table)
            ):
                skipped = ", ".join(delivery.skipped_files)
                raise ReconciliationError(
                    f"Skipping {skipped} would leave {table.name} empty"
                )
    return store.read(IMPORT_SUMMARY)


def quarantine(delivery: Delivery, store: TableStore) -> DataFrame:
    """Write only the rejected lines, so a delivery can be inspected before it is imported."""
    with store.transaction() as tx:
        tx.replace(REJECTED_LINES, delivery.rejected())
    return store.read(REJECTED_LINES)


def import_files_atomically(delivery: Delivery, store: TableStore) -> DataFrame:
    """Append each fully valid file to its staged table, and reject files with any invalid line.

    Rows keep their source file name and are committed together with the file's `imported_files`
    entry, so restarts and redeliveries are idempotent while rejected files can be retried.
    Returns all entries, each with the file's row count in the staged table.

    Fails on a store populated by another importer, since there is no record of its source files.
    """
    loads = (load for table in staged.DATASETS.values() for load in store.loads(table))
    if not all("file_name" in load.columns for load in loads):
        raise ReconciliationError(
            f"{store.location} holds rows that weren't imported file by file"
        )
    map_concurrently(
        store.spark,
        lambda name: _import_dataset_files(name, delivery, store),
        staged.DATASETS,
    )
    lineage_df = union_all(
        store.read(_with_file_name(table)).select(
            F.lit(name).alias("dataset"), "file_name"
        )
        for name, table in staged.DATASETS.items()
    )
    join_keys = list(IMPORTED_FILES.key)
    files_with_counts = store.read(IMPORTED_FILES).join(
        lineage_df.groupBy(join_keys).count(), join_keys, "left"
    )
    return files_with_counts.selectExpr(
        *IMPORTED_FILES.columns, "coalesce(count, 0) AS loaded_rows"
    )


def _import_dataset_files(dataset: str, delivery: Delivery, store: TableStore) -> None:
    previous_loads = [
        load for load in store.loads(IMPORTED_FILES) if load.label == dataset
    ]
    loaded_files = store.read_loads(IMPORTED_FILES, previous_loads).filter(
        "status = 'loaded'"
    )
    pending_lines = lookup(
        delivery.of(dataset), loaded_files.select("file_name"), "file_name", "left_anti"
    )
    rejected_lines = (
        Delivery(pending_lines)
        .rejected(dataset)
        .selectExpr(*IMPORTED_FILES.key, "line_no AS bad_line")
    )
    file_statuses = (
        union_all(
            [pending_lines.select(*IMPORTED_FILES.key, "line_no"), rejected_lines]
        )
        .groupBy(*IMPORTED_FILES.key)
        .agg(
            F.expr("count_if(line_no != 1) AS data_lines"),
            F.expr("min(bad_line) AS first_bad_line"),
        )
        .selectExpr("*", "IF(first_bad_line IS NULL, 'loaded', 'refused') AS status")
    )
    with store.transaction() as tx:
        tx.drop(previous_loads)
        status_load = tx.append(
            IMPORTED_FILES, loaded_files.unionByName(file_statuses), label=dataset
        )
        valid_files = tx.read_loads(IMPORTED_FILES, [status_load]).filter(
            "status = 'loaded'"
        )
        accepted_lines = lookup(
            pending_lines, valid_files.select("file_name"), "file_name", "left_semi"
        )
        valid_df = Delivery(accepted_lines).good_rows(dataset, "file_name")
        tx.append(_with_file_name(staged.DATASETS[dataset]), valid_df)


def _with_file_name(table: Table) -> Table:
    return replace(table, types={**table.types, "file_name": "string"})


def _summarize(delivery: Delivery, tables: TableView) -> DataFrame:
    dataset_rows = [{"dataset": name} for name in staged.DATASETS]
    lines_by_file = delivery.of().groupBy("dataset", "file_name")
    metric_dfs = [
        create_literal_df(tables.spark, dataset_rows, "dataset string"),
        lines_by_file.agg(
            F.expr("1 AS files"), F.expr("count_if(line_no != 1) AS data_lines")
        ),
        tables.read(REJECTED_LINES).selectExpr("dataset", "1 AS rejected_lines"),
    ]
    for name, table in staged.DATASETS.items():
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in table.columns
        )
        metric_exprs = (
            f"'{name}' AS dataset",
            "1 AS loaded_rows",
            f"{null_count_expr} AS null_values",
        )
        metric_dfs.append(tables.read(table).selectExpr(*metric_exprs))
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in IMPORT_SUMMARY.columns[1:]
    )
    return union_all(metric_dfs).groupBy("dataset").agg(*totals)
