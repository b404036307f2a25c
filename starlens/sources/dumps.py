"""Read and validate a delivery of tab-separated dump files and parse it into typed rows."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.errors import MissingInputError
from starlens.functions.dump_text import is_null_sql, fast_path_check_sql, value_sql
from starlens.schemas import staged
from starlens.schemas.table import Table
from starlens.sources.scratch import materialize
from starlens.sources.tables import to_source_table, read_table

log = logging.getLogger(__name__)

_DUMP_NAME = f"^(?:title_)?({'|'.join(staged.DATASETS)})(?![a-z])"

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "field_no": "int",
        "line": "string",
    },
)


class Delivery:
    """A batch of raw dump lines with the `staged.DUMP_LINES` schema.

    Methods that accept datasets default to all seven. Unknown datasets are ignored.
    """

    def __init__(
        self, lines: DataFrame, name: str = "a delivery", skipped: Sequence[str] = ()
    ):
        self.lines = lines
        self.name = name
        self.skipped_files = skipped

    @classmethod
    def from_table(
        cls, spark: SparkSession, location: str, table: Table = staged.DUMP_LINES
    ) -> Delivery:
        """Read a delivery from a landing table."""
        return cls(read_table(spark, location, table), table.name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Delivery:
        """Read a delivery from a directory of plain or compressed files.

        File names start with the dataset name: `akas.tsv`, `akas-00017.tsv`, `title.akas.tsv.gz`,
        `name.basics.tsv`. Other files are skipped with a warning. A directory with no dumps raises
        `MissingInputError`, since importing it would empty the staged tables.
        """
        raw_df = spark.read.text(folder, lineSep="\n").selectExpr(
            "monotonically_increasing_id() AS line_id",
            f"regexp_extract(replace(_metadata.file_name, '.', '_'), '{_DUMP_NAME}') AS dataset",
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start AS block",
            "value AS line",
        )
        names = sorted(path.rpartition("/")[2] for path in raw_df.inputFiles())
        if skipped := [
            name for name in names if not re.match(_DUMP_NAME, name.replace(".", "_"))
        ]:
            log.warning(
                "Skipping files that are named after no dataset: %s", ", ".join(skipped)
            )
        # Materializing to Parquet makes line IDs stable and lets later scans skip other datasets.
        lines_df, line_count = materialize(raw_df.filter("dataset != ''"))
        if not line_count:
            raise MissingInputError(f"{folder} holds no dump files")
        return cls(
            staged.DUMP_LINES.conform(_with_line_numbers(lines_df)), folder, skipped
        )

    def fingerprint(self) -> str:
        """Return a location-independent content fingerprint, or the delivery's name if empty."""
        hash_sql = "CAST(xxhash64(dataset, file_name, line_no, line) AS DECIMAL(28))"
        [(line_count, hash_sum)] = (
            self.of().selectExpr("count(*)", f"sum({hash_sql})").collect()
        )
        return f"{line_count}:{hash_sum}" if line_count else self.name

    def of(self, *datasets: str) -> DataFrame:
        """Return all lines of the given datasets, including headers."""
        return self.lines.filter(F.col("dataset").isin(*(datasets or staged.DATASETS)))

    def data_lines(self, *datasets: str) -> DataFrame:
        """Return the lines of the given datasets, excluding headers."""
        return self.of(*datasets).filter("line_no != 1")

    def good_rows(self, dataset: str, *line_columns: str) -> DataFrame:
        """Parse valid lines into staged rows, keeping duplicates and appending `line_columns`."""
        table = staged.DATASETS[dataset]
        valid_df = _with_fields(self.data_lines(dataset)).filter(
            f"{_validation_error_sql(table)} IS NULL"
        )
        return valid_df.selectExpr(*_columns_sql(table), *line_columns)

    def keyed_lines(self) -> DataFrame:
        """Return all data lines with `row_key`: key values as strings, null for invalid lines."""

        def row_key_sql(table: Table) -> str:
            fields = (f"get(fields, {table.columns.index(name)})" for name in table.key)
            values = map(value_sql, fields, (table.types[name] for name in table.key))
            key_values = ", ".join(f"string({value})" for value in values)
            return (
                f"IF({_validation_error_sql(table)} IS NULL, array({key_values}), NULL)"
            )

        row_key = F.expr(_by_dataset_sql((), row_key_sql))
        return (
            _with_fields(self.data_lines())
            .withColumn("row_key", row_key)
            .drop("fields")
        )

    def source_rows(self, table: Table) -> DataFrame:
        """Return valid rows in the source table's schema. Keys are not deduplicated."""
        return to_source_table(self.good_rows(table.name), table)

    def lenient_source_rows(self, table: Table) -> DataFrame:
        """Like `source_rows`, but set unparseable numbers and booleans to null and keep the row."""
        staged_table = staged.DATASETS[table.name]
        lines_df = _with_fields(self.data_lines(table.name))
        valid_df = lines_df.filter(
            f"{_validation_error_sql(staged_table, check_values=False)} IS NULL"
        )
        return to_source_table(valid_df.selectExpr(*_columns_sql(staged_table)), table)

    def rejected(self, *datasets: str) -> DataFrame:
        """Return the data lines that fail validation, in the `REJECTED_LINES` schema.

        `reason` is 'field_count' if the number of fields is wrong. Otherwise it is 'null_required'
        or 'bad_value' for the first invalid field, whose 1-based position is `field_no`.
        """
        fast_check = _by_dataset_sql(
            datasets, lambda table: fast_path_check_sql("line", table)
        )
        candidates_df = _with_fields(
            self.data_lines(*datasets).filter(f"NOT {fast_check}")
        )
        error_sql = _by_dataset_sql(datasets, _validation_error_sql)
        checked_df = candidates_df.selectExpr("*", f"inline(array({error_sql}))")
        return REJECTED_LINES.conform(checked_df.filter("reason IS NOT NULL"))

    def first_fields_of_rejected(self, dataset: str) -> DataFrame:
        """Return the decoded first field of each rejected line, which is usually an ID."""
        return _with_fields(self.rejected(dataset)).selectExpr(
            value_sql("fields[0]", "string")
        )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers, assuming line IDs are consecutive within each file split."""
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(F.expr("count(*) AS lines"), F.expr("max(line_id) AS last_id"))
        .selectExpr(
            "file_path",
            "block",
            "sum(lines) OVER (PARTITION BY file_path ORDER BY block) - last_id AS shift",
        )
    )
    joined_df = lines_df.join(materialize(offsets_df).rows, ["file_path", "block"])
    return joined_df.withColumn("line_no", F.expr("line_id + shift"))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Exploding a one-element array stops the optimizer from inlining the split into each predicate.
    return lines_df.selectExpr("*", r"explode(array(split(line, '\t'))) AS fields")


def _columns_sql(table: Table) -> list[str]:
    return [
        f"{value_sql(f'get(fields, {index})', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(table.types.items())
    ]


def _validation_error_sql(table: Table, check_values: bool = True) -> str:
    """Build SQL for the `reason` and `field_no` of a line's first error, or null if it is valid."""
    checks = [(f"size(fields) != {len(table.columns)}", "field_count", "int(NULL)")]
    for index, (name, sql_type) in enumerate(table.types.items()):
        field = f"get(fields, {index})"
        if name in table.required:
            checks.append((is_null_sql(field), "null_required", index + 1))
        if check_values and sql_type != "string":
            parse_failed = (
                f"NOT {is_null_sql(field)} AND {value_sql(field, sql_type)} IS NULL"
            )
            checks.append((parse_failed, "bad_value", index + 1))
    cases = (
        f"WHEN {condition} THEN struct('{reason}' AS reason, {field_no} AS field_no)"
        for condition, reason, field_no in checks
    )
    return f"CASE {' '.join(cases)} END"


def _by_dataset_sql(datasets: Sequence[str], to_sql: Callable[[Table], str]) -> str:
    cases = (
        f"WHEN '{n}' THEN {to_sql(staged.DATASETS[n])}"
        for n in datasets or staged.DATASETS
    )
    return f"CASE dataset {' '.join(cases)} END"
