from itertools import product

import numpy as np
import pytest

from starlens.models import queries
from starlens.models.careers import career_segments
from starlens.models.prediction import predict_popularity, predict_ratings
from starlens.models.regression import fit_least_squares, movie_rating_regression
from starlens.reports.catalogue import SourceCatalogue
from starlens.schemas import source
from starlens.sources.sql import CATALOGUE_CTES
from starlens.sources.tables import SourceTables
from tests.comparison import connect, collect_rows
from tests.tables import columns, make_source_tables, title


def load_features_and_ratings(data_dir):
    with connect(data_dir) as connection:
        movies = connection.sql(f"""
            WITH {CATALOGUE_CTES}
            SELECT 1, (startyear - 2000) / 10, ln(runtimeminutes), ln(numvotes), isadult::INT,
                   averagerating::DOUBLE
            FROM movies WHERE runtimeminutes > 0 AND numvotes > 0 AND isadult IS NOT NULL
                          AND averagerating IS NOT NULL""").fetchall()
    return np.array(movies)[:, :-1], np.array(movies)[:, -1]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_regression_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features, ratings = load_features_and_ratings(data_dir)
    weights = np.linalg.lstsq(features, ratings)[0]
    rows = queries.movie_rating_regression(spark, data_dir).collect()
    assert [row.coefficient for row in rows] == pytest.approx(weights, rel=1e-9)
    assert rows[0].movies == len(ratings)
    assert rows[0].rmse == pytest.approx(
        np.sqrt(np.mean((ratings - features @ weights) ** 2))
    )


def test_regression_returns_nulls_when_fit_is_not_unique(spark):
    titles = [
        title(f"tx{n}", 1990 + n, isadult=False, runtimeminutes=n * n)
        for n in range(1, 9)
    ]
    ratings = [(f"tx{n}", float(n), n % 3 + 1) for n in range(1, 9)]
    fit_df = movie_rating_regression(
        make_source_tables(spark, title_basics=titles, ratings=ratings)
    )
    assert collect_rows(fit_df.drop("term")) == [(None, 8, None)] * 5


@pytest.mark.parametrize("second", [[0.1] * 4, [0.3, 0.6, 0.9, 1.5]])
def test_least_squares_returns_none_for_constant_or_collinear_predictor(spark, second):
    df = columns(spark, a=[1.0, 2.0, 3.0, 5.0], b=second, y=[1.0, 3.0, 2.0, 7.0])
    assert fit_least_squares(df, ["a", "b"], "y") is None


def test_rating_model_beats_mean_baseline_on_held_out_titles(spark, medium_dir):
    forecast = predict_ratings(SourceTables.at(spark, medium_dir))
    rows = collect_rows(forecast.titles)
    errors = [
        float(actual) - predicted for _, actual, predicted in rows if actual is not None
    ]
    assert 300 < len(errors) < len(rows)
    assert forecast.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert forecast.rmse < 0.95 * forecast.baseline_rmse


def test_popularity_model_ranks_popular_titles_higher(spark, medium_dir):
    forecast = predict_popularity(SourceTables.at(spark, medium_dir))
    _, is_popular, probabilities = map(np.array, zip(*collect_rows(forecast.titles)))
    pairwise_signs = np.sign(
        probabilities[is_popular][:, None] - probabilities[~is_popular]
    )
    assert forecast.area_under_roc == pytest.approx((pairwise_signs.mean() + 1) / 2)
    assert forecast.area_under_roc > 0.7


@pytest.mark.parametrize(
    ("predict", "scale"), [(predict_ratings, (1, 10)), (predict_popularity, (0, 1))]
)
def test_held_out_ratings_do_not_leak_into_predictions(sources, predict, scale):
    train_df = sources[source.TITLE_BASICS].filter("start_year < 2020")
    train_only = {
        source.RATINGS: sources[source.RATINGS].join(train_df, "tconst", "left_semi")
    }
    predictions, train_only_predictions = (
        {
            tconst: predicted
            for tconst, _, predicted in collect_rows(predict(tables).titles)
        }
        for tables in (sources, sources.replacing(train_only))
    )
    assert predictions == train_only_predictions
    assert predictions and all(
        scale[0] <= predicted <= scale[1] for predicted in predictions.values()
    )


def test_models_learn_from_high_cardinality_genres(spark):
    titles, ratings = [], []
    for genre, index in product(range(400), range(5)):
        titles.append(
            title(f"{genre} {index}", 2000 if index else 2020, genres=f"Drama,g{genre}")
        )
        ratings.append((f"{genre} {index}", *[(1.0, 0), (9.0, 9000)][genre % 2]))
    sources = make_source_tables(spark, title_basics=titles, ratings=ratings)
    assert predict_ratings(sources).rmse < 0.1
    assert predict_popularity(sources).area_under_roc == pytest.approx(1)


@pytest.mark.parametrize("old_titles", [[], [title("old", 1990)]])
def test_models_predict_with_little_or_no_training_data(spark, old_titles):
    titles = [*old_titles, title("new", 2**31 - 1, None)]
    sources = make_source_tables(spark, title_basics=titles, ratings=[("old", 7.0, 1)])
    assert collect_rows(predict_ratings(sources).titles) == [
        ("new", None, 7.0 if old_titles else 5.5)
    ]
    assert collect_rows(predict_popularity(sources).titles) == [
        ("new", False, 0 if old_titles else 0.5)
    ]


def test_career_segments_recover_synthetic_clusters(spark):
    clusters = {
        "actor": (1950, "Western", 12),
        "director": (2020, "Drama", 8),
        None: (None, None, 5),
    }
    titles, credits = [], []
    for category, (year, genre, size) in clusters.items():
        titles += [title(f"{category}{n}", year, genres=genre) for n in range(3)]
        for person in range(size):
            title_indices = range(1 + person % 3)
            credits += [
                (f"{category}{n}", person, f"{category} {person}", category)
                for n in title_indices
            ]
    people = sorted({(credit[2],) for credit in credits})
    sources = make_source_tables(
        spark, title_basics=titles, name_basics=people, title_principals=credits
    )

    rows = career_segments(SourceCatalogue(sources), segments=3).collect()
    assert len(rows) == len(people)
    assert {
        (r.nconst.split()[0], r.segment, *r.segment_label.split(", ")[:2]) for r in rows
    } == {
        ("actor", 1, "acting", "Western"),
        ("director", 2, "directing", "Drama"),
        ("None", 3, "mixed crafts", "mixed genres"),
    }


def test_career_segments_distinguish_rare_secondary_genres(spark):
    titles = [title(f"common{n}", genres=f"common{n % 20}") for n in range(60)]
    titles += [title(genre, genres=f"Drama,{genre}") for genre in ("Noir", "Opera")]
    credits = [
        (genre, n, f"{genre} {n}", "actor")
        for genre in ("Noir", "Opera")
        for n in range(5)
    ]
    people = [(credit[2],) for credit in credits]
    sources = make_source_tables(
        spark, title_basics=titles, name_basics=people, title_principals=credits
    )
    first_run, second_run = (
        career_segments(SourceCatalogue(sources), 2).collect() for _ in range(2)
    )
    assert sorted(first_run) == sorted(second_run)
    assert len({(row.nconst.split()[0], row.segment) for row in first_run}) == 2
    assert {row.segment for row in first_run} == {1, 2}


def test_every_credited_person_has_segment_and_correct_stats(spark, awkward_dir):
    with connect(awkward_dir) as connection:
        expected = connection.sql(f"""
            WITH {CATALOGUE_CTES} SELECT nconst, count(DISTINCT tconst), min(startyear), max(startyear)
            FROM credits JOIN titles USING (tconst) GROUP BY nconst""").fetchall()
    segments_df = queries.career_segments(spark, awkward_dir)
    assigned_df = segments_df.filter("segment BETWEEN 1 AND 8 AND distance >= 0")
    assert set(
        collect_rows(assigned_df, "nconst", "titles", "first_year", "last_year")
    ) == set(expected)
