"""Split comma-separated strings into arrays, and expand arrays into numbered columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_comma_list(column: str) -> Column:
    """Split on commas without trimming. An empty string gives an empty array; null stays null."""
    return F.expr(f"IF({column} = '', array(), split({column}, ','))")


def first_items_as_columns(column: str, prefix: str, count: int = 3) -> list[Column]:
    """Return the first `count` elements as `prefix_1`, `prefix_2`, etc., padded with nulls."""
    return [
        F.expr(f"get({column}, {index}) AS {prefix}_{index + 1}")
        for index in range(count)
    ]
