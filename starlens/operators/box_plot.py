"""Exact box plot statistics for a column with one decimal place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distance from the quartiles to the fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def box_plot(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the `size`, quartiles, fences, whiskers and number of `outliers` for each group.

    Quartiles are interpolated linearly. Whiskers are the extreme values on or inside the fences.

    A decimal(3,1) has fewer than 2,000 possible values, so a group of any size is first aggregated
    into a histogram with at most that many bins. After scaling by 10, quartiles and fences are
    multiples of 1/8, which doubles represent exactly.
    """
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(group_col, value_col)
        .agg(F.expr("count(*) AS n"))
        .withColumn("tenths", F.expr(f"int({value_col} * 10)"))
    )
    quartiles = histogram.groupBy(group_col).agg(
        F.expr("sum(n) AS size"),
        F.expr("percentile(tenths, array(0.25D, 0.5D, 0.75D), n) AS q"),
        F.expr("collect_list(struct(tenths, n)) AS bars"),
    )
    with_fences = quartiles.selectExpr(
        "*",
        f"q[0] - {IQR_MULTIPLIER}D * (q[2] - q[0]) AS low",
        f"q[2] + {IQR_MULTIPLIER}D * (q[2] - q[0]) AS high",
    ).withColumn(
        "inside",
        F.expr("filter(bars, bar -> low <= bar.tenths AND bar.tenths <= high)"),
    )
    return with_fences.selectExpr(
        group_col,
        "size",
        "q[0] / 10 AS q1",
        "q[1] / 10 AS median",
        "q[2] / 10 AS q3",
        "low / 10 AS fence_low",
        "high / 10 AS fence_high",
        "array_min(inside.tenths) / 10 AS whisker_low",
        "array_max(inside.tenths) / 10 AS whisker_high",
        "size - aggregate(inside.n, 0L, (total, n) -> total + n) AS outliers",
    )
