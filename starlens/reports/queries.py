"""Entry points that run each report on a warehouse, source tables or staged tables.

Keyword arguments are forwarded to the report of the same name, which documents them.
"""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import layout, warehouse
from starlens.reports import (
    estimates,
    lookups,
    publishing,
    regions,
)
from starlens.reports.catalogue import WarehouseCatalogue, open_catalogue
from starlens.sources.dumps import Delivery
from starlens.sources.scratch import scratch_location
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables


def approx_vote_quantiles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Estimate vote count quantiles per title type."""
    return estimates.approx_vote_quantiles(
        open_catalogue(spark, data_dir), **parameters
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct credited people per decade and category, with totals."""
    return estimates.approx_distinct_people(open_catalogue(spark, data_dir))


def regional_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, renamed and rated titles per region. Requires source or staged tables."""
    return regions.regional_catalogue(SourceTables.at(spark, data_dir))


def lay_out_star_for_lookups(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Build a star schema, optimize its layout and query by `name`, `min_votes` and `title_type`."""
    store = warehouse.build_scratch_star(spark, SourceTables.at(spark, data_dir))
    layout.optimize_layout(store)
    return lookups.run_lookups(store, **parameters)


def publish_report_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Publish the full report set from a persisted star schema, building it first if missing."""
    catalogue = open_catalogue(spark, data_dir)
    if not isinstance(catalogue, WarehouseCatalogue):
        sources = SourceTables.at(spark, data_dir)
        catalogue = WarehouseCatalogue(warehouse.build_scratch_star(spark, sources))
    return publishing.publish_reports(
        catalogue, TableStore(spark, output_dir), **parameters
    )


def dumps_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Run the full pipeline on the landed delivery: source tables, star schema, people leaderboard."""
    delivery = Delivery.from_table(spark, data_dir)
    location = output_dir or scratch_location(spark, "delivery")
    return publishing.dumps_to_leaderboard(delivery, location, **parameters)
