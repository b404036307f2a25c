"""Validation of declared table constraints using Spark jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.errors import ConstraintError
from starlens.operators.frames import union_all
from starlens.operators.joins import (
    fits_broadcast,
    repartition_by_size,
    find_missing_values,
    prefilter_by_keys,
)
from starlens.operators.keys import find_duplicate_keys
from starlens.schemas.table import Table


def verify(
    table: Table, read: Callable[[Table], DataFrame], changed: DataFrame | None = None
) -> None:
    """Raise `ConstraintError` if a not-null, unique or foreign key constraint is violated.

    `read` loads the table and the tables it references. All checks run as a single query. If
    `changed` is given, only those rows and their keys are checked, which assumes the table was
    valid before the change.
    """
    df = read(table) if changed is None else changed

    def get_keys_to_check(key: Sequence[str]) -> DataFrame:
        keys = read(table).select(*key)
        return keys if changed is None else prefilter_by_keys(keys, changed, key)

    any_null = " OR ".join(f"{name} IS NULL" for name in table.required) or "false"
    violations = {"rows with a null in a required column": df.filter(any_null)}
    for key in [table.key, (table.surrogate,)] if table.surrogate else [table.key]:
        violations[f"repeated values of ({', '.join(key)})"] = _find_duplicate_keys(
            get_keys_to_check(key)
        )
    for name, parent in table.references.items():
        missing = find_missing_values(df.dropna(subset=name), read(parent), name)
        violations[f"values of {name} that {parent.name} lacks"] = missing
    labelled = (
        invalid_df.select(F.lit(rule).alias("rule"))
        for rule, invalid_df in violations.items()
    )
    if failure := union_all(labelled).orderBy("rule").first():
        raise ConstraintError(
            f"{table.name} has {violations[failure.rule].count()} {failure.rule}"
        )


def length_report(df: DataFrame, table: Table) -> DataFrame:
    """Return the violation count and maximum observed length for each length-limited column.

    Rows with the same natural key and value lengths are counted once.
    """
    limits = table.max_lengths.items()
    exceeds_limit = " OR ".join(f"length({name}) > {limit}" for name, limit in limits)
    # Only violating rows keep their key, so the rest deduplicate to a few rows before the shuffle.
    lengths = df.selectExpr(
        f"IF({exceeds_limit}, struct({', '.join(table.key)}), NULL) AS offender",
        *(f"length({name}) AS {name}_length" for name in table.max_lengths),
    ).distinct()
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, {limit} AS max_length,
                   count_if({name}_length > {limit}) AS too_long,
                   coalesce(max({name}_length), 0) AS longest)"""
        for name, limit in limits
    )
    return lengths.selectExpr(f"inline(array({stats_sql}))")


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once.

    For large inputs with composite keys, the full keys are shuffled only if a hash is duplicated.
    """
    if len(keys.columns) > 1 and not fits_broadcast(keys):
        if not _find_duplicate_keys(
            keys.select(F.xxhash64(*keys.columns).alias("hash"))
        ).count():
            return keys.limit(0)
    return find_duplicate_keys(*repartition_by_size(keys.columns, keys), keys.columns)
