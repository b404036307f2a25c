"""Column profiling: null counts, length violations and frequent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.constraints import length_report
from starlens.operators.frames import union_all
from starlens.plans.dimensions import person_rows, title_rows
from starlens.schemas import source, star
from starlens.schemas.table import Table
from starlens.sources.tables import SourceTables

CREDIT_COLUMNS = ("tconst", "nconst", "category", "job", "characters")


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count nulls per column in a single pass. Only required columns with nulls fail the check."""
    column_stats = ", ".join(
        f"""struct('{name}' AS column_name, {name in table.required} AS required,
                   count(*) AS row_count, count(*) - count({name}) AS null_count)"""
        for name in table.columns
    )
    return df.selectExpr(f"inline(array({column_stats}))").selectExpr(
        f"'{table.name}' AS table_name", "*", "NOT required OR null_count = 0 AS passed"
    )


def count_length_violations(sources: SourceTables) -> DataFrame:
    """Count the person, role and title values that exceed database column length limits."""
    roles = sources[source.TITLE_PRINCIPALS].withColumnRenamed(
        "characters", "character_name"
    )
    return union_all(
        [
            length_report(person_rows(sources), star.DIM_PERSON),
            length_report(roles, star.DIM_ROLE),
            length_report(title_rows(sources), star.DIM_TITLE),
        ]
    )


def find_frequent_credit_values(
    sources: SourceTables, min_support: float = 0.01
) -> DataFrame:
    """Find each credit column's values, including null, with a frequency of at least `min_support`.

    These are the hot keys in the warehouse's joins. A single pass builds a frequent-items sketch
    per column, sized to keep the frequency error below `min_support / 4`. Every value that meets
    the threshold is therefore returned, and none below half of it is.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(20 / min_support)
    sketches = ", ".join(
        f"struct('{name}' AS column_name, approx_top_k({name}, {top_k}, {max_items_tracked}) AS top)"
        for name in CREDIT_COLUMNS
    )
    return (
        sources[source.TITLE_PRINCIPALS]
        .selectExpr(f"inline(array({sketches}))", "count(*) AS total_rows")
        .selectExpr(
            "column_name", "inline(top) AS (value, estimated_rows)", "total_rows"
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
    )
