"""Parquet tables with atomic, manifest-based commits.

Every write goes to a new folder, `<store>/<table>/load-<id>`, and stays invisible until a manifest,
`<store>/_manifests/<version>.json`, lists it. A job can therefore write, validate and then publish
several tables atomically; if it fails before publishing, readers see no changes. Files are never
deleted, so a running report keeps a consistent snapshot. A store supports only one writer job at a
time.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence, Set
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starlens.errors import MissingInputError
from starlens.schemas.table import Table
from starlens.sources.files import Folder, compact_codec, write_and_count
from starlens.sources.scratch import scratch_location

log = logging.getLogger(__name__)

# Metadata column holding each row's file name. File names are unique within a store.
FILE_NAME = "_metadata.file_name"

# Compaction threshold: above this many loads per table and label, the smaller half can be merged.
MAX_LOADS = 32


@dataclass(frozen=True)
class Load:
    """Metadata for one completed write, with an optional label set by the job.

    If some of its files have been rewritten to another load, `files` lists those still active.
    """

    folder: str
    columns: list[str]
    rows: int
    label: str | None = None
    files: list[str] | None = None

    @property
    def paths(self) -> list[str]:
        return (
            [self.folder]
            if self.files is None
            else [f"{self.folder}/{n}" for n in self.files]
        )


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    run: int = 0
    tables: dict[str, list[Load]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _Manifest:
        content = json.loads(text)
        tables = {
            name: [Load(**x) for x in loads]
            for name, loads in content["tables"].items()
        }
        return cls(**{**content, "tables": tables})

    def without(self, prefixes: tuple[str, ...]) -> _Manifest:
        tables, progress = (
            {
                name: entry
                for name, entry in entries.items()
                if not name.startswith(prefixes)
            }
            for entries in (self.tables, self.progress)
        )
        return _Manifest(self.version, self.run, tables, progress)


class TableView(ABC):
    """Read access to a store's tables, either as published or from within a transaction."""

    spark: SparkSession
    location: str

    @abstractmethod
    def loads(self, table: Table) -> list[Load]:
        """Return the table's loads, oldest first, or an empty list if it doesn't exist."""

    def has(self, table: Table) -> bool:
        return bool(self.loads(table))

    def row_count(self, table: Table) -> int:
        return sum(load.rows for load in self.loads(table))

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise MissingInputError(f"{self.location} has no table {table.name}")
        return self.read_loads(table, self.loads(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read_loads(table, self.loads(table))

    def read_loads(self, table: Table, loads: Sequence[Load]) -> DataFrame:
        for load in loads:
            if not set(table.columns) <= set(load.columns):
                raise MissingInputError(
                    f"{table.name} was written with columns {load.columns}"
                )
        return self._read_paths(
            table, [path for load in loads if load.rows for path in load.paths]
        )

    def _read_paths(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(
            *(f"{self.location}/{p}" for p in paths)
        )


class TableStore(TableView):
    """A snapshot of the tables at a location, taken on open, plus this run's own changes.

    If no location is given, a new store is created under the checkpoint folder. `run` is this run's
    sequence number among the runs that have published to the store, starting at 1.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_location(spark, "store")).rstrip("/")
        self._manifests = Folder(spark, f"{self.location}/_manifests")
        latest = self._manifests.last_name("*.json")
        self._current = (
            _Manifest.parse(self._manifests.read_text(latest))
            if latest
            else _Manifest()
        )
        self._publishing = Lock()
        self.run = self._current.run + 1

    def loads(self, table: Table) -> list[Load]:
        return self._current.tables.get(table.name, [])

    def progress(self, job: str) -> int | None:
        """Return the last progress marker, such as a batch ID, committed with a job's tables."""
        return self._current.progress.get(job)

    @contextmanager
    def transaction(self, discarding: tuple[str, ...] = ()) -> Iterator[Transaction]:
        """Publish the block's writes atomically, unless it raises.

        Existing tables and progress markers that match a prefix in `discarding` are dropped.
        """
        transaction = Transaction(self, discarding)
        yield transaction
        self.publish(transaction)

    def publish(self, transaction: Transaction) -> None:
        with self._publishing:
            retained = self._current.without(transaction.discarding)
            changed = {
                table.name: transaction.loads(table) for table in transaction.tables
            }
            manifest = _Manifest(
                version=self._current.version + 1,
                run=self.run,
                tables={**retained.tables, **changed},
                progress={**retained.progress, **transaction.progress},
            )
            name = f"{manifest.version:012}.json"
            self._manifests.create_text(name, json.dumps(asdict(manifest), indent=1))
            self._current = manifest

    def unused_folders(self) -> list[str]:
        """List folders and files from replaced or uncommitted writes, for retention cleanup."""
        used = {
            load.folder: load
            for loads in self._current.tables.values()
            for load in loads
        }
        root = Folder(self.spark, self.location)
        unused = [
            p for p in root.find("*/load-*") if "/".join(p.split("/")[-2:]) not in used
        ]
        for load in (load for load in used.values() if load.files is not None):
            part_files = root.find(f"{load.folder}/part-*")
            unused += [
                path for path in part_files if path.rpartition("/")[2] not in load.files
            ]
        return unused


class Transaction(TableView):
    """Uncommitted writes, with read-your-writes semantics. Threads may write different tables."""

    def __init__(self, store: TableStore, discarding: tuple[str, ...]):
        self.spark = store.spark
        self.location = store.location
        self.discarding = discarding
        self.progress: dict[str, int] = {}
        self._store = store
        self._tables: dict[str, Table] = {}
        self._added: dict[str, list[Load]] = {}
        self._dropped: set[str] = set()
        self._trimmed: dict[str, Load] = {}

    @property
    def tables(self) -> list[Table]:
        """The tables written so far."""
        return list(self._tables.values())

    def loads(self, table: Table) -> list[Load]:
        published = (
            [] if table.name.startswith(self.discarding) else self._store.loads(table)
        )
        loads = published + self._added.get(table.name, [])
        return [
            self._trimmed.get(x.folder, x)
            for x in loads
            if x.folder not in self._dropped
        ]

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> Load:
        """Append rows to a table, matching columns by name."""
        folder = f"{table.name}/load-{uuid4().hex}"
        rows = table.conform(rows)
        if table.sorted_by:
            rows = rows.sortWithinPartitions(*table.sorted_by)
        count = write_and_count(
            rows, f"{self.location}/{folder}", codec=compact_codec(self.spark)
        )
        log.info("Wrote %d rows to %s", count, table.name)
        load = Load(folder, table.columns, count, label)
        self._tables[table.name] = table
        self._added.setdefault(table.name, []).append(load)
        return load

    def drop(self, loads: Sequence[Load]) -> None:
        """Remove loads from a table. The transaction must also append to that table."""
        self._dropped.update(load.folder for load in loads)

    def replace(self, table: Table, rows: DataFrame) -> Load:
        """Overwrite a table with `rows`, which may be derived from the same table."""
        self.drop(self.loads(table))
        return self.append(table, rows)

    def take_files(self, table: Table, file_names: Set[str]) -> DataFrame:
        """Remove files from a table that this transaction appends to, and return their rows."""
        removed_paths = []
        retained_files = defaultdict(list)
        for path in self.read(table).inputFiles():
            *_, folder, name = path.split("/")
            if name in file_names:
                removed_paths.append(f"{table.name}/{folder}/{name}")
            else:
                retained_files[f"{table.name}/{folder}"].append(name)
        removed_df = self._read_paths(table, removed_paths)
        rows_per_file = (
            dict(removed_df.groupBy(FILE_NAME).count().collect())
            if removed_paths
            else {}
        )
        removed_counts = Counter()
        for folder, _, name in (path.rpartition("/") for path in removed_paths):
            removed_counts[folder] += rows_per_file[name]
        for load in (
            load for load in self.loads(table) if load.folder in removed_counts
        ):
            row_count = load.rows - removed_counts[load.folder]
            files = sorted(retained_files[load.folder])
            self._trimmed[load.folder] = replace(load, rows=row_count, files=files)
        self.drop(
            [
                load
                for load in self.loads(table)
                if not load.rows and load.folder in removed_counts
            ]
        )
        return removed_df

    def fold_small_loads(self, label: str | None = None) -> None:
        """Compact each written table's smallest loads with `label` once it has over `MAX_LOADS`."""
        for table in self.tables:
            loads = [load for load in self.loads(table) if load.label == label]
            if len(loads) > MAX_LOADS:
                small_loads = sorted(loads, key=lambda load: load.rows)[
                    : len(loads) // 2 + 1
                ]
                self.drop(small_loads)
                self.append(
                    table, self.read_loads(table, small_loads).hint("rebalance"), label
                )
