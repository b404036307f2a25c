"""Tables maintained incrementally from a stream of rating updates.

A title's updates are ordered by `dumped_at`, then `update_id`, even if they are late or duplicated.
Late data is never dropped, so there are no watermarks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.periods import to_utc_date
from starlens.functions.ratings import mean_of_totals, rating_totals
from starlens.functions.title_types import broad_type_of, is_television_or_film
from starlens.operators.joins import lookup, prefilter_by_keys
from starlens.operators.keys import latest_per_key
from starlens.reports.catalogue import MIN_VOTES
from starlens.schemas import source
from starlens.schemas.table import Table
from starlens.sources.store import TableStore, TableView, Transaction
from starlens.sources.tables import SourceTables
from starlens.streaming.batches import start_stream
from starlens.streaming.state import (
    add_to_running_totals,
    append_versions,
    get_latest_versions,
    deduplicate_stream,
)

LATENESS_THRESHOLD = timedelta(hours=24)

_MEASURES = {"average_rating": "decimal(3,1)", "num_votes": "int"}
_RATING_TOTALS = {"rating_sum": "decimal(18,1)", "rating_count": "bigint"}

CURRENT_RATINGS = Table(
    "current_ratings",
    {
        "tconst": "string",
        "update_id": "bigint",
        **_MEASURES,
        "vote_gain": "bigint",
        "batch_id": "bigint",
    },
    key=("tconst",),
)

DAILY_UPDATES = Table(
    "daily_rating_updates",
    {
        "dump_day": "date",
        "title_type": "string",
        "updates": "bigint",
        "late_updates": "bigint",
        "mean_rating": "double",
        **_RATING_TOTALS,
    },
    key=("dump_day", "title_type"),
)

COMPARISON = Table(
    "live_television_vs_film",
    {
        "broad_type": "string",
        "number_of_titles": "bigint",
        "overall_average_rating": "double",
        **_RATING_TOTALS,
    },
    key=("broad_type",),
)

# The latest applied update for each title in the comparison, and the measures it replaced.
COMPARED_TITLES = Table(
    "live_television_vs_film_titles",
    {
        "tconst": "string",
        "broad_type": "string",
        "version": "struct<dumped_at timestamp, update_id bigint>",
        "measures": "struct<average_rating decimal(3,1), num_votes int>",
        "replaced": "struct<average_rating decimal(3,1), num_votes int>",
        "batch_id": "bigint",
    },
    key=("tconst",),
)


def track_latest_ratings(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain each title's latest update, and vote gain since its first, in `current_ratings`.

    The state holds two updates per title, and each batch writes only the affected titles.
    For large numbers of titles, use the RocksDB state store, as `starlens.session` does.
    """
    update_struct = "struct(dumped_at, update_id, averagerating, numvotes)"
    title_ratings = (
        updates.groupBy("tconst")
        .agg(
            F.expr(f"min({update_struct}) AS oldest"),
            F.expr(f"max({update_struct}) AS newest"),
        )
        .selectExpr(
            "tconst",
            "newest.update_id",
            "newest.averagerating AS average_rating",
            "newest.numvotes AS num_votes",
            "bigint(newest.numvotes) - oldest.numvotes AS vote_gain",
        )
    )

    def apply_batch(batch_df: DataFrame, batch_id: int, tx: Transaction) -> None:
        append_versions(tx, CURRENT_RATINGS, batch_df, batch_id)

    return start_stream(
        "latest_ratings", title_ratings, store, apply_batch, interval, stateful=True
    )


def latest_ratings(tables: TableView) -> DataFrame:
    """Read the current ratings maintained by `track_latest_ratings`."""
    return get_latest_versions(tables, CURRENT_RATINGS).drop("batch_id")


def count_daily_updates(
    updates: DataFrame,
    sources: SourceTables,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of updates to known titles per UTC day and title type.

    Each update is counted once, on first arrival. Late updates are added to their event date.
    """
    title_types = sources[source.TITLE_BASICS].select("tconst", "title_type")
    delay_us = "unix_micros(received_at) - unix_micros(dumped_at)"
    late_count = F.expr(
        f"count_if({delay_us} > {LATENESS_THRESHOLD // timedelta(microseconds=1)}) AS late_updates"
    )

    def apply_batch(batch_df: DataFrame, _: int, tx: Transaction) -> None:
        increments = (
            lookup(
                batch_df, prefilter_by_keys(title_types, batch_df, ["tconst"]), "tconst"
            )
            .groupBy(to_utc_date("dumped_at").alias("dump_day"), "title_type")
            .agg(
                F.expr("count(*) AS updates"),
                late_count,
                *rating_totals("averagerating"),
            )
        )
        totals = add_to_running_totals(tx, DAILY_UPDATES, increments)
        tx.replace(DAILY_UPDATES, totals.withColumn("mean_rating", mean_of_totals()))

    deduplicated = deduplicate_stream(updates, ["update_id"])
    return start_stream(
        "daily_updates", deduplicated, store, apply_batch, interval, stateful=True
    )


def daily_updates(tables: TableView) -> DataFrame:
    """Read the daily totals maintained by `count_daily_updates`."""
    return tables.read_or_empty(DAILY_UPDATES).drop(*_RATING_TOTALS)


def track_television_vs_film(
    updates: DataFrame,
    sources: SourceTables,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the television vs. film comparison for titles above the vote threshold.

    Totals are initialized once from the source ratings. Each batch then retracts its titles' old
    contributions and adds the new ones, so titles can cross the threshold in either direction.
    A restart requires the same `sources`.
    """
    title_types = sources[source.TITLE_BASICS].filter(
        is_television_or_film() & F.isnotnull("start_year")
    )
    title_types = title_types.select("tconst", broad_type_of().alias("broad_type"))
    ratings = sources[source.RATINGS].select(
        "tconst", F.struct(*_MEASURES).alias("initial")
    )
    if not store.has(COMPARISON):
        with store.transaction() as tx:
            _apply_comparison_deltas(
                tx,
                _compute_comparison_deltas(
                    title_types.join(ratings, "tconst"), "initial", 1
                ),
            )

    def apply_batch(batch_df: DataFrame, batch_id: int, tx: Transaction) -> None:
        incoming = batch_df.selectExpr(
            "tconst",
            "struct(dumped_at, update_id) AS version",
            "struct(averagerating AS average_rating, numvotes AS num_votes) AS measures",
        )
        applied = get_latest_versions(tx, COMPARED_TITLES, incoming).selectExpr(
            "tconst", "version AS applied_version", "measures AS applied_measures"
        )
        newer_versions = (
            latest_per_key(incoming, ["tconst"], ["version"])
            .join(applied, "tconst", "left")
            .filter("applied_version IS NULL OR version > applied_version")
            .join(prefilter_by_keys(title_types, incoming, ["tconst"]), "tconst")
            .join(prefilter_by_keys(ratings, incoming, ["tconst"]), "tconst", "left")
            .withColumn("replaced", F.coalesce("applied_measures", "initial"))
        )
        changes = append_versions(tx, COMPARED_TITLES, newer_versions, batch_id)
        additions = _compute_comparison_deltas(changes, "measures", 1)
        retractions = _compute_comparison_deltas(changes, "replaced", -1)
        _apply_comparison_deltas(tx, additions.union(retractions))

    return start_stream("television_vs_film", updates, store, apply_batch, interval)


def television_vs_film(tables: TableView) -> DataFrame:
    """Read the comparison maintained by `track_television_vs_film`."""
    return tables.read(COMPARISON).drop(*_RATING_TOTALS)


def _compute_comparison_deltas(
    titles: DataFrame, measures_column: str, sign: int
) -> DataFrame:
    return titles.filter(f"{measures_column}.num_votes > {MIN_VOTES}").selectExpr(
        "broad_type",
        f"{sign} AS number_of_titles",
        f"{sign} * {measures_column}.average_rating AS rating_sum",
        f"nvl2({measures_column}.average_rating, {sign}, 0) AS rating_count",
    )


def _apply_comparison_deltas(tx: Transaction, deltas: DataFrame) -> None:
    totals = add_to_running_totals(tx, COMPARISON, deltas).filter(
        "number_of_titles > 0"
    )
    tx.replace(
        COMPARISON, totals.withColumn("overall_average_rating", mean_of_totals())
    )
