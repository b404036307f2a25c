"""Running a set of reports on one warehouse and writing each result as a table."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.operators.frames import create_literal_df, union_all
from starlens.plans.end_to_end import dumps_to_warehouse
from starlens.reports import genres, people, series, significance, titles
from starlens.reports.catalogue import Catalogue, WarehouseCatalogue
from starlens.schemas.table import Table
from starlens.sources.dumps import Delivery
from starlens.sources.store import TableStore

Report = Callable[..., DataFrame]

DEFAULT_REPORTS: tuple[Report, ...] = (
    titles.top_rated_titles,
    titles.title_type_rollup,
    titles.television_vs_film,
    people.principal_leaderboard,
    people.role_leaderboard,
    people.person_works,
    titles.films_per_decade,
    series.series_season_ratings,
    genres.genre_rating_rows,
    significance.ttest_adult_ratings,
    significance.ttest_century_ratings,
    significance.ttest_action_comedy_votes,
    significance.ttest_series_lifespan,
    significance.ttest_parent_votes,
)


def publish(name: str, result: DataFrame, output: TableStore) -> Table:
    """Replace the table of that name with a report's result."""
    table = Table(name, dict(result.dtypes))
    with output.transaction() as tx:
        tx.replace(table, result)
    return table


def publish_reports(
    catalogue: Catalogue,
    output: TableStore,
    reports: Sequence[Report] = DEFAULT_REPORTS,
    **parameters,
) -> DataFrame:
    """Run reports side by side and write each to a table of its name.

    Each gets those of the parameters that it takes. If one fails, the others are still published
    before its error is raised. Returns each `report` with its `row_count` and, for tests, whether
    any of its rows is `significant`.
    """
    taken = {report: inspect.signature(report).parameters.keys() for report in reports}
    if unknown := parameters.keys() - set().union(*taken.values()):
        raise ValueError(f"No report takes {', '.join(sorted(unknown))}")

    def run(report: Report) -> Table:
        own = {
            name: value for name, value in parameters.items() if name in taken[report]
        }
        return publish(report.__name__, report(catalogue, **own), output)

    return _summarize(map_concurrently(output.spark, run, reports), output)


def dumps_to_leaderboard(delivery: Delivery, location: str, **parameters) -> DataFrame:
    """Build a warehouse from a raw delivery and run `principal_leaderboard` on the written star."""
    catalogue = WarehouseCatalogue(dumps_to_warehouse(delivery, location))
    return people.principal_leaderboard(catalogue, **parameters)


def _summarize(tables: Sequence[Table], output: TableStore) -> DataFrame:
    counts = create_literal_df(
        output.spark,
        [
            {"report": table.name, "row_count": output.row_count(table)}
            for table in tables
        ],
        "report string, row_count bigint, significant boolean",
    )
    verdicts = (
        output.read(table).select(F.lit(table.name).alias("report"), "significant")
        for table in tables
        if "significant" in table.columns
    )
    return (
        union_all([counts, *verdicts])
        .groupBy("report")
        .agg(
            F.expr("max(row_count) AS row_count"),
            F.expr("bool_or(significant) AS significant"),
        )
    )
