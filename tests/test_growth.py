"""Check that jobs on large tables keep shuffle volume and partition skew low."""

import pytest

from starlens.errors import ConstraintError
from starlens.models import careers
from starlens.network import distances, influence
from starlens.network.collaboration import CreditGraph
from starlens.operators.constraints import verify
from starlens.plans import facts, warehouse
from starlens.quality.references import count_fact_row_outcomes
from starlens.reports.catalogue import open_catalogue
from starlens.schemas import staged, star
from starlens.schemas.table import Table
from starlens.sources.scratch import materialize
from starlens.streaming.batches import read_parquet_stream
from starlens.streaming.ingest import ingest_credits
from tests.comparison import get_max_partition_share, collect_rows
from tests.tables import columns, make_df, settings, title, write_tables
from tests.work import SMALL_PARTITIONS_CONF, shuffled

NUM_ROWS = 40_000


def make_credit_facts(spark, role="id % 50"):
    exprs = "id DIV 8", "id * 7919 % 5000", role, "id % 8"
    df = spark.range(NUM_ROWS).selectExpr(*exprs).toDF(*star.FACT_CREDITS.columns)
    return materialize(star.FACT_CREDITS.conform(df)).rows


@pytest.fixture(scope="module")
def credits_dir(tmp_path_factory):
    """Write skewed synthetic credits: two roles dominate, and one person is in every title."""
    credits = [
        (
            f"t{n // 8}",
            n % 8,
            f"n{n % 8 and n * 7919 % 4999}",
            "actor" if n % 2 else "self",
        )
        + (None, None if n % 20 else f"part {n}")
        for n in range(NUM_ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("credits"),
        title_principals=credits,
        title_basics_import=[
            title(f"t{n}", genres="Drama,War") for n in range(NUM_ROWS // 8)
        ],
        name_basics_import=[(f"n{n}",) for n in range(5000)],
    )


@pytest.fixture(autouse=True)
def few_salts(monkeypatch):
    """Limit salting: on small tables, sampling finds false hot keys and replicas outnumber rows."""
    monkeypatch.setattr("starlens.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("starlens.operators.joins.MIN_SALTS", 1)


def test_credits_with_frequent_roles_skip_role_shuffle(
    spark, credits_dir, nothing_is_small
):
    sources = facts.read_fact_sources(spark, credits_dir)
    store = warehouse.build_scratch_star(spark, sources, star.DIMENSIONS)
    with shuffled(spark) as build_metrics:
        fact_df, row_count = materialize(
            warehouse.build_star_rows(star.FACT_CREDITS, sources, store)
        )
    with shuffled(spark) as denormalize_metrics:
        assert (
            materialize(facts.denormalize_credits(store, fact_df)).size
            == row_count
            == NUM_ROWS
        )
    assert max(build_metrics["rows"], denormalize_metrics["rows"]) < 3 * NUM_ROWS


def test_verify_does_not_shuffle_keys_of_valid_table(spark, nothing_is_small):
    table = Table("wide", {"a": "string", "b": "string"}, key=("a", "b"))
    df = spark.range(NUM_ROWS).selectExpr(
        "md5(string(id)) AS a", "sha(string(id)) AS b"
    )
    with shuffled(spark) as metrics:
        verify(table, lambda _: df)
    assert metrics["bytes"] < 20 * NUM_ROWS


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark, nothing_is_small):
    table = Table("wide", {"a": "string", "b": "string"}, key=("a", "b"))
    df = columns(spark, a=["x", None], b=[None, "x"])
    verify(table, lambda _: df)
    with pytest.raises(ConstraintError, match="2 repeated"):
        verify(table, lambda _: df.union(df))


def test_credit_stream_stores_only_deduplication_state_in_rocksdb(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    sources = facts.read_fact_sources(session, awkward_dir)
    store = warehouse.build_scratch_star(
        session, sources, [star.DIM_TITLE, star.DIM_PERSON]
    )
    table = staged.TITLE_PRINCIPALS
    credits_df = read_parquet_stream(
        session, f"{awkward_dir}/{table.name}.parquet", table
    )
    query = ingest_credits(credits_df, store)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.operatorName == "dedupe"
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_credits_per_title_shuffles_each_credit_once(spark, store):
    titles_df = make_df(
        spark, star.DIM_TITLE, [(n, f"t{n}") for n in range(NUM_ROWS // 8)]
    )
    with store.transaction() as tx:
        tx.append(star.FACT_CREDITS, make_credit_facts(spark, role="id % 5"))
        tx.append(star.DIM_TITLE, titles_df)
    with shuffled(spark) as metrics:
        title_stats = collect_rows(warehouse.credits_per_title(store).drop("tconst"))
    assert title_stats == [(8, 8, 5, 28)] * (NUM_ROWS // 8)
    assert metrics["rows"] < 1.2 * NUM_ROWS


def test_credit_reconciliation_task_count_scales_with_input_size(spark, credits_dir):
    conf = SMALL_PARTITIONS_CONF | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"
    }
    with settings(spark, conf), shuffled(spark) as metrics:
        outcomes = collect_rows(
            count_fact_row_outcomes(facts.read_fact_sources(spark, credits_dir))
        )
    assert (star.FACT_CREDITS.name, "loaded", NUM_ROWS) in outcomes
    assert metrics["most_tasks"] > 8


def test_pagerank_shuffle_volume_is_bounded_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(influence, "MIN_EDGES_PER_TASK", 100)
    monkeypatch.setattr(
        influence.HotKeys, "of", lambda _, key: influence.HotKeys(key, (), 1)
    )
    edges = materialize(
        spark.range(NUM_ROWS).selectExpr("id % 200 AS person", "id DIV 200 AS title")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}), shuffled(
        spark
    ) as metrics:
        scores = collect_rows(
            influence.compute_person_scores(edges, 4), "degree", "score"
        )
    assert scores == [(200, pytest.approx(1 / 400))] * 200
    assert metrics["rows"] < 2.4 * NUM_ROWS


def test_bfs_step_with_large_frontier_shuffles_edges_once_by_title(
    spark, nothing_is_small
):
    edges = materialize(
        make_credit_facts(spark).selectExpr("person_key person", "title_key title")
    )
    with shuffled(spark) as metrics:
        reached_df, remaining_edges = distances._step(
            edges, spark.range(400).toDF("person"), 400
        )
        assert reached_df.count() > 400 and 0 < remaining_edges.size < NUM_ROWS
    assert metrics["rows"] < 3 * NUM_ROWS


def test_person_title_aggregation_is_evenly_partitioned_by_person(spark, credits_dir):
    with settings(spark, SMALL_PARTITIONS_CONF):
        agg_df = careers._aggregate_person_titles(open_catalogue(spark, credits_dir))
        assert (
            agg_df.selectExpr("person_key", "spark_partition_id()").distinct().count()
            < 5100
        )
        assert get_max_partition_share(agg_df) < 0.25


def test_graph_build_shuffles_credits_at_most_twice(
    spark, credits_dir, nothing_is_small
):
    with shuffled(spark) as metrics:
        graph = CreditGraph(open_catalogue(spark, credits_dir))
    assert metrics["rows"] < 2.6 * NUM_ROWS
    assert set(collect_rows(graph.components(), "component_id", "component_size")) == {
        ("n0", 4999)
    }
