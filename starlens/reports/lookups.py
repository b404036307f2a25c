"""Lookups on a persisted star schema, by person, vote threshold and title type.

Results are correct for any layout, but scans skip most data once `plans.layout` has optimized it.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import (
    collect_values_if_small,
    lookup,
    materialize_for_join,
    prefilter_by_keys,
)
from starlens.plans.layout import compute_scan_fraction
from starlens.reports.catalogue import MIN_VOTES
from starlens.reports.people import DEFAULT_NAME
from starlens.schemas import star
from starlens.sources.store import TableView

log = logging.getLogger(__name__)


class LookupResult(NamedTuple):
    rows: DataFrame
    share_read: float


def run_lookups(
    tables: TableView,
    name: str = DEFAULT_NAME,
    min_votes: int = MIN_VOTES,
    title_type: str = "movie",
) -> DataFrame:
    """Union the results of all three lookups and log the fraction of its table that each scans."""
    results = {
        "person": find_credits_by_name(tables, name),
        "votes": find_ratings_by_min_votes(tables, min_votes),
        "type": find_titles_by_type(tables, title_type),
    }
    for kind, (_, scan_fraction) in results.items():
        log.info(
            "The lookup by %s reads %.1f%% of its table", kind, 100 * scan_fraction
        )
    return union_all(
        results[kind].rows.selectExpr(f"'{kind}' AS lookup", "*") for kind in results
    )


def find_credits_by_name(tables: TableView, name: str) -> LookupResult:
    """Find all credits for people with the given name."""
    people = tables.read(star.DIM_PERSON).filter(F.col("primary_name") == name)
    people = materialize_for_join(people.selectExpr("person_key", "nconstid AS nconst"))
    credits = tables.read(star.FACT_CREDITS)
    scan_fraction = 1.0
    if (keys := collect_values_if_small(people, "person_key")) is not None:
        credits = credits.filter(F.col("person_key").isin(keys))
        key_array = F.lit(keys).cast("array<bigint>")
        in_range = F.exists(
            key_array, lambda key: key.between(F.col("least"), F.col("greatest"))
        )
        scan_fraction = compute_scan_fraction(tables, star.FACT_CREDITS, in_range)
    matched_credits = _with_title_ids(lookup(credits, people, "person_key"), tables)
    return LookupResult(
        matched_credits.select("tconst", "principal_ordering", "nconst"), scan_fraction
    )


def find_ratings_by_min_votes(tables: TableView, min_votes: int) -> LookupResult:
    """Find ratings with more than `min_votes` votes."""
    ratings = tables.read(star.FACT_RATINGS).filter(F.col("num_votes") > min_votes)
    scan_fraction = compute_scan_fraction(
        tables, star.FACT_RATINGS, F.col("greatest") > min_votes
    )
    return LookupResult(
        _with_title_ids(ratings, tables).select("tconst", "num_votes"), scan_fraction
    )


def find_titles_by_type(tables: TableView, title_type: str) -> LookupResult:
    """Find titles of the given type."""
    titles = tables.read(star.DIM_TITLE).filter(F.col("title_type") == title_type)
    in_range = F.lit(title_type).between(F.col("least"), F.col("greatest"))
    scan_fraction = compute_scan_fraction(tables, star.DIM_TITLE, in_range)
    return LookupResult(titles.selectExpr("tconstid AS tconst"), scan_fraction)


def _with_title_ids(df: DataFrame, tables: TableView) -> DataFrame:
    df = materialize_for_join(df)
    title_ids = tables.read(star.DIM_TITLE).selectExpr(
        "title_key", "tconstid AS tconst"
    )
    return lookup(df, prefilter_by_keys(title_ids, df, ["title_key"]), "title_key")
