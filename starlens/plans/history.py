"""Title rating history as validity periods (SCD Type 2), for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.operators.keys import latest_per_key, with_row_index
from starlens.plans.facts import get_dated_titles
from starlens.schemas import star
from starlens.schemas.table import Table
from starlens.sources.scratch import materialize
from starlens.sources.store import TableStore, TableView

RATING_HISTORY = Table(
    f"{star.FACT_RATINGS.name}_history",
    {
        "period_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        **star.FACT_RATINGS.types,
    },
    key=("title_key", "period_no"),
)


def build_history(ratings: DataFrame, updates: DataFrame, store: TableStore) -> None:
    """Rebuild the rating history for titles that have a start year.

    A title's first period holds its staged rating and has a null `valid_from`. The last update at
    each timestamp starts a new period if either measure changed. A period ends when the next starts.

    Adjacent rows are matched by a global sort index rather than a per-title window, so a heavily
    updated title is spread across many tasks.
    """
    updates = updates.selectExpr(
        "tconst",
        "dumped_at AS valid_from",
        "update_id",
        "averagerating AS average_rating",
        "numvotes AS num_votes",
    )
    versions = latest_per_key(
        union_all([updates, ratings]), ["tconst", "valid_from"], ["update_id"]
    )
    versions = lookup(versions, get_dated_titles(store), "tconst", probe=updates)
    versions = _with_chronological_index(versions.drop("tconst", "update_id"))
    versions = versions.withColumn("measures", F.struct("average_rating", "num_votes"))
    previous = versions.selectExpr("place + 1 AS place", "title_key", "measures")
    periods = _with_chronological_index(
        versions.join(previous, previous.columns, "left_anti").drop("measures")
    )

    first_indexes = periods.groupBy("title_key").agg(
        F.expr("min(place) AS first_place")
    )
    period_ends = periods.selectExpr(
        "title_key", "place - 1 AS place", "valid_from AS valid_to"
    )
    periods = lookup(periods, first_indexes, "title_key").join(
        period_ends, ["title_key", "place"], "left"
    )
    with store.transaction() as tx:
        tx.replace(
            RATING_HISTORY,
            periods.selectExpr("*", "place - first_place + 1 AS period_no"),
        )


def ratings_as_of(tables: TableView, timestamp: datetime) -> DataFrame:
    """Return the ratings fact table as of the given timestamp."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return star.FACT_RATINGS.conform(
        tables.read(RATING_HISTORY).filter(has_started & not_expired)
    )


def denormalize_history(tables: TableView) -> DataFrame:
    """Return the rating history with title IDs in place of surrogate keys."""
    title_ids = tables.read(star.DIM_TITLE).selectExpr(
        "title_key", "tconstid AS tconst"
    )
    history = lookup(tables.read(RATING_HISTORY), title_ids, "title_key")
    return history.select("tconst", *RATING_HISTORY.columns).drop(
        "title_key", "date_key"
    )


def _with_chronological_index(versions: DataFrame) -> DataFrame:
    return with_row_index(
        materialize(versions).rows, "place", "title_key", "valid_from"
    )
