"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starlens.quality.columns import CREDIT_COLUMNS
from starlens.quality.queries import approx_frequent_credit_values
from starlens.reports.queries import approx_distinct_people, approx_vote_quantiles
from starlens.sources.sql import CATALOGUE_CTES
from tests.comparison import connect, collect_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {CATALOGUE_CTES} {query}").fetchall()


def test_vote_quantiles(spark, data_dir):
    base_query = "SELECT titletype, list(numvotes ORDER BY numvotes) FROM rated"
    votes_by_type = dict(
        run_exact_query(data_dir, f"{base_query} WHERE numvotes IS NOT NULL GROUP BY 1")
    )
    rows = collect_rows(approx_vote_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(votes_by_type)
    for title_type, percentile, title_count, estimate in rows:
        values = votes_by_type[title_type]
        tolerance = 0.001 * title_count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert title_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * title_count / 100
            <= max_rank + tolerance
        )


def test_distinct_people(spark, data_dir):
    query = """
        SELECT grouping("decade") + grouping(category), "decade", category, count(*),
               count(DISTINCT nconst)
        FROM credits JOIN titles USING (tconst) WHERE startyear IS NOT NULL
        GROUP BY ROLLUP ("decade", category)"""
    exact_counts = {row[:4]: row[4] for row in run_exact_query(data_dir, query)}
    estimates = {
        row[:4]: row[4] for row in collect_rows(approx_distinct_people(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_credit_values(spark, data_dir):
    query = " UNION ALL ".join(
        f"SELECT '{c}', {c}, count(*) FROM title_principals GROUP BY 2"
        for c in CREDIT_COLUMNS
    )
    exact_counts = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    total = sum(exact_counts.values()) // len(CREDIT_COLUMNS)
    rows = collect_rows(approx_frequent_credit_values(spark, data_dir))
    assert {key for key, count in exact_counts.items() if count >= total / 100} <= {
        r[:2] for r in rows
    }
    for column, value, estimate, total_rows in rows:
        assert total_rows == total
        assert (
            exact_counts[column, value]
            >= total / 200
            >= abs(estimate - exact_counts[column, value])
        )
