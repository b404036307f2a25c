"""Exact mean ratings.

`avg` of a decimal with scale 1 keeps only five decimal places, and rounding again to two can be off
by 0.01. Means are therefore computed from an exact sum and count, which can also be re-aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest decimal that Spark still sums in a plain 64-bit integer.
_SUM_INPUT_TYPE = "DECIMAL(8,1)"


def rating_totals(rating: str = "average_rating") -> list[Column]:
    """Return the `rating_sum` and `rating_count` aggregates over non-null ratings."""
    return [
        F.expr(f"sum(CAST({rating} AS {_SUM_INPUT_TYPE})) AS rating_sum"),
        F.expr(f"count({rating}) AS rating_count"),
    ]


def merge_rating_totals() -> list[Column]:
    """Return aggregates that combine partial results from `rating_totals`."""
    return [F.sum(column).alias(column) for column in ("rating_sum", "rating_count")]


def mean_of_totals(total: str = "rating_sum", count: str = "rating_count") -> Column:
    """Return `total / count` rounded half away from zero to two places, or null if `count` is 0."""
    return F.expr(
        f"CAST(round(try_divide(CAST({total} AS DECIMAL(18,1)), {count}), 2) AS DOUBLE)"
    )


def mean_rating(rating: str = "average_rating") -> Column:
    """Aggregate non-null ratings to their rounded mean, or null if there are none."""
    return mean_of_totals(
        f"sum(CAST({rating} AS {_SUM_INPUT_TYPE}))", f"count({rating})"
    )
