"""Incremental warehouse loads for new deliveries and rating updates.

Each job runs in a single transaction, preserves existing surrogate keys, and is safe to rerun.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.functions.ratings import rating_totals
from starlens.operators.constraints import verify
from starlens.operators.joins import prefilter_by_keys
from starlens.plans import dimensions, facts
from starlens.plans.changes import insert_absent, set_conflicts_aside, upsert
from starlens.schemas import star
from starlens.schemas.table import Table
from starlens.sources.dumps import Delivery
from starlens.sources.scratch import materialize
from starlens.sources.store import Load, TableStore, TableView
from starlens.sources.tables import SourceTables

log = logging.getLogger(__name__)

# Tracks the last update applied to each title, so stale updates can't overwrite newer measures.
RATING_VERSIONS = Table(
    f"{star.FACT_RATINGS.name}_versions",
    {"title_key": "bigint", "version": "struct<dumped_at timestamp, update_id bigint>"},
    key=("title_key",),
)


class MergeCounts(NamedTuple):
    changed_titles: int
    unusable_updates: int


def extend_years(delivery: Delivery, store: TableStore) -> Load:
    """Extend the date dimension to cover the delivered titles, keeping the years contiguous."""
    existing_years = store.read(star.DIM_DATE).select("year")
    years = existing_years.union(delivery.good_rows("title_basics").select("startyear"))
    with store.transaction() as tx:
        inserted = insert_absent(tx, star.DIM_DATE, dimensions.build_date_rows(years))
    log.info("Inserted %d years", inserted.rows)
    return inserted


def extend_roles(delivery: Delivery, store: TableStore) -> Load:
    """Insert new roles from the delivery, using null-safe matching to avoid duplicates."""
    roles = dimensions.build_role_rows(delivery.good_rows("title_principals"))
    with store.transaction() as tx:
        inserted = insert_absent(tx, star.DIM_ROLE, roles)
    log.info("Inserted %d roles", inserted.rows)
    return inserted


def upsert_people(delivery: Delivery, store: TableStore) -> int:
    """Upsert the delivered people and return the number of rows inserted or updated.

    A person with conflicting rows in the delivery is left unchanged, and those rows are
    quarantined in `dim_person_conflicts`.
    """
    people = materialize(
        dimensions.person_rows(SourceTables(delivery.source_rows)).distinct()
    )
    with store.transaction() as tx:
        valid_df = set_conflicts_aside(tx, star.DIM_PERSON, people.rows)
        changed_count = upsert(tx, star.DIM_PERSON, valid_df)
    log.info("Inserted or updated %d people", changed_count)
    return changed_count


def merge_rating_updates(updates: DataFrame, store: TableStore) -> MergeCounts:
    """Merge each title's latest update into the ratings fact table, including null measures.

    Updates are ordered by `dumped_at`, then `update_id`, across this batch and all previous
    merges. An update is unusable if its title is unknown or has no start year. Duplicate updates
    are counted once.
    """
    latest_updates = (
        updates.drop("received_at")
        .distinct()
        .groupBy("tconst")
        .agg(
            F.expr(
                "max(struct(dumped_at, update_id, averagerating, numvotes)) AS newest"
            ),
            F.expr("count(*) AS updates"),
        )
        .selectExpr(
            "tconst",
            "updates",
            "struct(newest.dumped_at, newest.update_id) AS version",
            "newest.averagerating AS average_rating",
            "newest.numvotes AS num_votes",
        )
    )
    titles = prefilter_by_keys(
        facts.get_dated_titles(store), latest_updates, ["tconst"]
    )
    keyed = materialize(
        latest_updates.join(titles, "tconst", "left").drop("tconst")
    ).rows
    [[unusable_count]] = keyed.selectExpr(
        "coalesce(sum(nvl2(title_key, 0, updates)), 0)"
    ).collect()
    with store.transaction() as tx:
        applied = prefilter_by_keys(
            tx.read_or_empty(RATING_VERSIONS), keyed, ["title_key"]
        )
        newer = (
            keyed.filter("title_key IS NOT NULL")
            .join(applied.toDF("title_key", "applied"), "title_key", "left")
            .filter("applied IS NULL OR version > applied")
        )
        tables = star.FACT_RATINGS, RATING_VERSIONS
        changed_count, _ = map_concurrently(
            store.spark, lambda t: upsert(tx, t, newer), tables
        )
        tx.fold_small_loads()
    counts = MergeCounts(changed_count, unusable_count)
    log.info(
        "Changed the ratings of %d titles; %d updates had no usable title", *counts
    )
    return counts


def append_complete_ratings(ratings: DataFrame, store: TableStore) -> int:
    """Append ratings that have a title, a year and both measures, and return the row count.

    On any failure, including a duplicate title in the fact table, the transaction is rolled back
    and the error is raised.
    """
    with store.transaction() as tx:
        load = tx.append(
            star.FACT_RATINGS, facts.build_rating_facts(ratings.dropna(), tx)
        )
        verify(star.FACT_RATINGS, tx.read)
    log.info("Loaded %d complete ratings", load.rows)
    return load.rows


def ratings_per_year(tables: TableView) -> DataFrame:
    """Return per-year control totals for the ratings fact table."""
    return (
        tables.read(star.FACT_RATINGS)
        .groupBy("date_key")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("sum(num_votes) AS total_votes"),
            *rating_totals(),
        )
        .drop("rating_count")
    )
