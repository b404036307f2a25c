import logging

import pytest

from starlens.errors import ConstraintError, MissingInputError
from starlens.plans import facts, sql, warehouse
from starlens.plans.source_tables import prepare_source_tables
from starlens.schemas import star
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import make_df, reopen_store, make_source_tables, title


def test_similar_roles_get_distinct_surrogate_keys(spark, store):
    roles = [
        ("a|b", "c", None),
        ("a", "b|c", None),
        (None, "a", None),
        ("a", None, None),
    ]
    roles += [("a", "<<NULL>>", None), ("a", "", None), (None, None, None)]
    credits = [("tx1", ordering, "nx1", *role) for ordering, role in enumerate(roles)]
    dropped_credits = [
        ("tx1", 90, None),
        ("tx1", 91, "nx2"),
        ("tx2", 1, "nx1"),
        *credits,
    ]
    sources = make_source_tables(
        spark,
        title_basics=[title("tx1")],
        name_basics=[("nx1",)],
        title_principals=credits + dropped_credits,
    )
    warehouse.rebuild(sources, store)
    denormalized_rows = collect_rows(facts.denormalize_credits(store))
    assert_same_rows([row[:6] for row in denormalized_rows], credits)
    assert sorted(row[-1] for row in denormalized_rows) == list(
        range(1, len(roles) + 1)
    )


def test_rebuild_replaces_all_tables_atomically(spark, sources, store, caplog):
    warehouse.rebuild(sources, store)
    with caplog.at_level(logging.WARNING):
        warehouse.warn_of_long_values(store)
    assert "character_name is limited to 500 characters" in caplog.text
    loads_before = [store.loads(table) for table in star.TABLES]

    with pytest.raises(ConstraintError, match="tconstid"):
        warehouse.rebuild(
            make_source_tables(spark, title_basics=[title("tx1")] * 2), store
        )
    assert [reopen_store(store).loads(table) for table in star.TABLES] == loads_before

    warehouse.rebuild(make_source_tables(spark, title_basics=[title("tx1")]), store)
    assert [reopen_store(store).read(table).count() for table in star.TABLES] == [
        1,
        0,
        0,
        1,
        0,
        0,
    ]


def test_build_status_counts_orphaned_rows(spark, store):
    warehouse.resume(
        make_source_tables(spark, title_basics=[title("tx1", 2000)]),
        store,
        star.DIMENSIONS,
    )
    with store.transaction() as tx:
        rows = [(1, 2000), (2, 2000), (1, 1999), (2, 1999)]
        tx.append(star.FACT_RATINGS, make_df(spark, star.FACT_RATINGS, rows))
    assert ("fact_title_ratings", 5, None, 4, 3) in collect_rows(
        warehouse.get_build_status(store)
    )


def test_fact_build_requires_dimensions(sources, store):
    with pytest.raises(MissingInputError):
        warehouse.resume(sources, store, [star.FACT_RATINGS])


def test_resume_rejects_building_dimension_referenced_by_existing_fact(
    spark, sources, store
):
    with store.transaction() as tx:
        tx.append(star.FACT_CREDITS, star.FACT_CREDITS.empty(spark))
    with pytest.raises(ConstraintError, match="dim_role"):
        warehouse.resume(sources, store, [star.DIM_ROLE])
