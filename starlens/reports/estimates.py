"""Approximate aggregations using bounded-size sketches that can be merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.periods import decade_of
from starlens.reports.catalogue import Catalogue

PERCENTS = (25, 50, 75, 90, 99)

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog buckets have a standard error of 0.8%.
DISTINCT_BUCKET_BITS = 14


def approx_vote_quantiles(
    catalogue: Catalogue, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate vote count quantiles per title type, to help choose vote thresholds."""
    fractions = [percent / 100 for percent in percents]
    return (
        catalogue.rated_titles()
        .filter("num_votes IS NOT NULL")
        .groupBy("title_type")
        .agg(
            F.lit(list(percents)).alias("percent"),
            F.expr("count(*) AS titles"),
            F.percentile_approx("num_votes", fractions, QUANTILE_ACCURACY).alias(
                "num_votes"
            ),
        )
        .selectExpr("title_type", "titles", "inline(arrays_zip(percent, num_votes))")
        .select("title_type", "percent", "titles", "num_votes")
    )


def approx_distinct_people(catalogue: Catalogue) -> DataFrame:
    """Count credits and estimate distinct people, rolled up by decade and category.

    `rollup_level` is 0 per decade and category, 1 per decade and 2 for the grand total.
    Totals merge the level 0 sketches, so a person in several groups is counted only once.
    """
    dated_titles = catalogue.titles.filter("start_year IS NOT NULL")
    titles = dated_titles.select("title_key", decade_of("start_year").alias("decade"))
    credits = catalogue.with_people(catalogue.categorised_credits_in(titles).distinct())
    return (
        credits.groupBy("decade", "category")
        .agg(
            F.expr("count(*) AS credits"),
            F.expr(
                f"hll_sketch_agg(xxhash64(person_key), {DISTINCT_BUCKET_BITS}) AS sketch"
            ),
        )
        .rollup("decade", "category")
        .agg(
            F.expr("bit_count(grouping_id()) AS rollup_level"),
            F.expr("sum(credits) AS credits"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
        )
        .select("rollup_level", "decade", "category", "credits", "people")
    )
