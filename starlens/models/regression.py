"""Multiple linear regression of movie ratings on year, runtime, votes and the adult flag."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from starlens.operators.joins import materialize_for_join
from starlens.schemas import source
from starlens.sources.tables import SourceTables

TERMS = {
    "decades": "(start_year - 2000D) / 10",
    "log_runtime": "ln(runtime_minutes)",
    "log_votes": "ln(num_votes)",
    "adult": "double(is_adult)",
}

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def movie_rating_regression(sources: SourceTables) -> DataFrame:
    """Return the OLS `coefficient` of each `term`, with the number of `movies` and the `rmse`.

    The coefficients and RMSE are null if there is no unique solution.
    """
    movies = materialize_for_join(
        sources[source.TITLE_BASICS]
        .filter("title_type = 'movie' AND runtime_minutes > 0")
        .join(sources[source.RATINGS].filter("num_votes > 0"), "tconst")
        .dropna(subset=["start_year", "is_adult", "average_rating"])
        .selectExpr(
            "double(average_rating) AS rating",
            *(f"{sql} AS {term}" for term, sql in TERMS.items()),
        )
    )
    coefficients = fit_least_squares(movies, list(TERMS), "rating")
    terms = ["intercept", *TERMS]
    weights = (
        [f"{weight!r}D" for weight in coefficients]
        if coefficients
        else ["double(NULL)"] * len(terms)
    )
    prediction_sql = " + ".join(
        f"{weight} * {value}" for weight, value in zip(weights, ["1", *TERMS])
    )
    term_structs = ", ".join(
        f"struct('{t}' AS term, {w} AS coefficient)" for t, w in zip(terms, weights)
    )
    return movies.selectExpr(
        f"inline(array({term_structs}))",
        "count(*) AS movies",
        f"sqrt(avg(pow(rating - ({prediction_sql}), 2))) AS rmse",
    )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> list[float] | None:
    """Return the intercept and one slope per predictor, or None if there is no unique solution.

    Means and covariances are computed in one pass, and only those are collected to the driver. MLlib
    isn't used because it silently returns an arbitrary solution when there is more than one.
    """
    columns = [*predictors, target]
    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    [summary] = df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
        f"array({', '.join(covariances)}) AS covariances",
        f"{' AND '.join(f'min({name}) < max({name})' for name in predictors)} AS all_vary",
    ).collect()
    if not summary.all_vary:
        return None

    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = summary.covariances
    covariance = upper + np.triu(upper, 1).T
    stddev = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation).min() < COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    intercept = summary.means[-1] - slopes @ summary.means[:-1]
    return [float(intercept), *slopes.tolist()]
