"""Test incremental loads and updates. The dump lines are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from starlens.errors import ConstraintError
from starlens.plans import facts, refresh, warehouse
from starlens.plans.backfill import backfill_credits
from starlens.schemas import source, staged, star
from tests.comparison import collect_rows
from tests.tables import (
    make_delivery,
    make_df,
    reopen_store,
    settings,
    make_source_tables,
    title,
)


def make_title_line(tconst, year=2000):
    return f"{tconst}\tmovie\tT\tT\t0\t{year}\t\\N\t\\N\t\\N"


def make_person_line(nconst, name="N"):
    return f"{nconst}\t{name}\t\\N\t\\N\t\\N\t\\N"


def test_extend_years_fills_gaps_and_is_idempotent(spark, store):
    warehouse.rebuild(
        make_source_tables(spark, title_basics=[title("tx1", 2000)]),
        store,
        [star.DIM_DATE],
    )
    lines = [make_title_line("tx2", 2003), make_title_line("\\N", 1900)]
    delivery = make_delivery(spark, {"title_basics": lines})
    assert refresh.extend_years(delivery, store).rows == 3
    assert refresh.extend_years(delivery, store).rows == 0
    assert sorted(collect_rows(store.read(star.DIM_DATE), "year")) == [
        (y,) for y in range(2000, 2004)
    ]


def test_roles_with_nulls_are_not_inserted_twice(spark, store):
    sources = make_source_tables(spark, title_principals=[("tx1", 1, "nx1", "actor")])
    warehouse.rebuild(sources, store, [star.DIM_ROLE])
    lines = ["tx1\t1\tnx1\tactor\t\\N\t\\N", *["tx1\t2\tnx1\t\\N\t\\N\t\\N"] * 2]
    delivery = make_delivery(spark, {"title_principals": lines})
    assert refresh.extend_roles(delivery, store).rows == 1
    assert refresh.extend_roles(delivery, store).rows == 0
    roles_df = store.read(star.DIM_ROLE)
    assert set(collect_rows(roles_df, "role_key", "category")) == {
        (1, "actor"),
        (2, None),
    }


def test_rating_merge_keeps_latest_update_and_is_idempotent(spark, store):
    titles = [title("tx1"), title("tx2"), title("undated", None)]
    sources = make_source_tables(spark, title_basics=titles, ratings=[("tx1", 5.0, 5)])
    warehouse.rebuild(
        sources, store, [star.DIM_DATE, star.DIM_TITLE, star.FACT_RATINGS]
    )
    early = datetime(2026, 3, 1)
    late = datetime(2026, 3, 2)
    rows = [
        (9, "tx1", 1.0, 1, early),
        (1, "tx1", 2.0, 2, late),
        (2, "tx1", None, 3, late),
    ]
    rows += [
        (3, "tx2", 4.0, 4, early),
        (4, "undated", 1.0, 1, early),
        (5, "tx9", 1.0, 1, early),
    ]
    updates_df = make_df(spark, staged.RATING_UPDATES, rows * 2)

    assert refresh.merge_rating_updates(updates_df, store) == (2, 2)
    merged_df = facts.with_title_ids(store.read(star.FACT_RATINGS), store)
    assert set(collect_rows(merged_df, "tconst", "average_rating", "num_votes")) == {
        ("tx1", None, 3),
        ("tx2", Decimal("4.0"), 4),
    }
    assert refresh.merge_rating_updates(updates_df, store) == (0, 2)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_rating_merge_is_independent_of_batch_order(spark, store, order):
    sources = make_source_tables(
        spark, title_basics=[title("tx1")], ratings=[("tx1", 9.0, 9)]
    )
    warehouse.rebuild(
        sources, store, [star.DIM_DATE, star.DIM_TITLE, star.FACT_RATINGS]
    )
    early = datetime(2026, 3, 10)
    late = datetime(2026, 3, 20)
    rows = [
        (7, "tx1", 2.0, 2, early),
        (1, "tx1", 3.0, 3, late),
        (2, "tx1", 9.0, 9, late),
    ]
    for index in order:
        refresh.merge_rating_updates(
            make_df(spark, staged.RATING_UPDATES, [rows[index]]), store
        )
    assert collect_rows(reopen_store(store).read(star.FACT_RATINGS), "num_votes") == [
        (9,)
    ]


def test_single_row_upsert_rewrites_one_file(spark, store):
    ids = [f"id{n}" for n in range(100)]
    sources = make_source_tables(
        spark,
        title_basics=[title(id) for id in ids],
        name_basics=[(id,) for id in ids],
        ratings=[(id, 5.0, 5) for id in ids],
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        warehouse.rebuild(sources, store)
    files_before = {
        t: set(store.read(t).inputFiles()) for t in (star.DIM_PERSON, star.FACT_RATINGS)
    }
    update = (1, "id7", 1.0, 1, datetime(2026, 3, 1))
    refresh.merge_rating_updates(make_df(spark, staged.RATING_UPDATES, [update]), store)
    refresh.upsert_people(
        make_delivery(spark, {"name_basics": [make_person_line("id7")]}), store
    )
    for table, files in files_before.items():
        df = reopen_store(store).read(table)
        [rewritten] = files - set(df.inputFiles())
        assert len(files) >= 10 and rewritten.rpartition("/")[2] in " ".join(
            store.unused_folders()
        )
        assert (
            df.count()
            == df.select(*table.key).distinct().count()
            == store.row_count(table)
        )
        assert store.row_count(table) == 100


def test_failed_append_commits_no_ratings(spark, store):
    ratings = [("tx1", 5.0, 5), ("tx2", None, 5), ("tx9", 5.0, 5)]
    sources = make_source_tables(
        spark, title_basics=[title("tx1"), title("tx2")], ratings=ratings
    )
    warehouse.rebuild(sources, store, [star.DIM_DATE, star.DIM_TITLE])
    assert refresh.append_complete_ratings(sources[source.RATINGS], store) == 1

    conflicting_df = make_df(spark, source.RATINGS, [("tx2", 6.0, 6), ("tx1", 6.0, 6)])
    with pytest.raises(ConstraintError):
        refresh.append_complete_ratings(conflicting_df, store)
    assert collect_rows(refresh.ratings_per_year(reopen_store(store))) == [
        (2019, 1, 5, Decimal("5.0"))
    ]


def test_backfill_loads_credit_whose_person_was_added_by_another_job(spark, store):
    sources = make_source_tables(
        spark, title_basics=[title("tx1")], title_principals=[("tx1", 1, "nx1")]
    )
    warehouse.rebuild(sources, store)
    refresh.upsert_people(
        make_delivery(spark, {"name_basics": [make_person_line("nx1")]}), store
    )
    backfill_credits(sources, make_delivery(spark, {}), store)
    assert collect_rows(store.read(star.FACT_CREDITS)) == [(1, 1, 1, 1)]
