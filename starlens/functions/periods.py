"""Column expressions for calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def decade_of(year: str) -> Column:
    """Round the year down to a multiple of 10."""
    return F.expr(f"{year} - pmod({year}, 10)")


def century_of(year: str) -> Column:
    """Round the year down to a multiple of 100, e.g. 1895 becomes 1800."""
    return F.expr(f"{year} - pmod({year}, 100)")


def in_periods(year: str, length: int, *starts: int) -> Column:
    """Check whether the year falls in any of the given periods.

    Unlike a filter on a derived period column, this supports predicate pushdown.
    """
    return F.expr(
        " OR ".join(f"{year} BETWEEN {y} AND {y + length - 1}" for y in starts)
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
