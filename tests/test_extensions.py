"""Test star schema extensions: lookup layout, bridge tables and ratings history."""

from datetime import UTC, datetime

from starlens.plans import warehouse
from starlens.plans.bridges import build_bridges, denormalize_bridges
from starlens.plans.history import build_history, ratings_as_of, denormalize_history
from starlens.plans.layout import optimize_layout
from starlens.reports import lookups
from starlens.schemas import source, staged, star
from tests.comparison import collect_rows
from tests.tables import make_df, make_source_tables, title


def test_bridges_keep_first_positions_and_split_weight_equally(spark, store):
    sources = make_source_tables(
        spark,
        title_basics=[title("tx1", genres="a,,b,a, a,c")],
        name_basics=[("nx1", None, None, None, "", "tx9,tx1")],
        crew=[("tx1", "nx9,nx1,nx1", None), ("tx9", None, "nx1")],
    )
    warehouse.rebuild(sources, store, [star.DIM_TITLE, star.DIM_PERSON])
    assert list(build_bridges(sources, store).values()) == [0, 1, 1, 0, 1]
    assert set(collect_rows(denormalize_bridges(store))) == {
        *(
            ("genres", "tx1", *item, 0.25)
            for item in [("a", 1), ("b", 3), (" a", 5), ("c", 6)]
        ),
        ("directors", "tx1", "nx1", 2, 1.0),
        ("knownfortitles", "nx1", "tx1", 2, 1.0),
    }


def test_history_returns_point_in_time_ratings(spark, store):
    sources = make_source_tables(
        spark, title_basics=[title("tx1")], ratings=[("tx1", None, 10)]
    )
    warehouse.rebuild(sources, store, [star.DIM_DATE, star.DIM_TITLE])
    days = [datetime(2026, 3, day, tzinfo=UTC) for day in range(1, 6)]
    updates = [(1, 10, 1), (3, 20, 2), (2, 99, 2), (4, 20, 3), (5, 10, 4)] * 2
    rows = [
        (update_id, "tx1", None, votes, days[day]) for update_id, votes, day in updates
    ]
    build_history(
        sources[source.RATINGS], make_df(spark, staged.RATING_UPDATES, rows), store
    )

    periods = collect_rows(denormalize_history(store), "period_no", "num_votes")
    assert sorted(periods) == [(1, 10), (2, 20), (3, 10)]
    votes = [collect_rows(ratings_as_of(store, day), "num_votes") for day in days]
    assert votes == [[(count,)] for count in (10, 10, 20, 20, 10)]
