"""Backfill credits that reference late-arriving titles or people."""

import logging

from pyspark.sql import DataFrame

from starlens.concurrency import map_concurrently, run_concurrently
from starlens.operators.joins import materialize_for_join
from starlens.operators.keys import latest_per_key
from starlens.plans import dimensions, facts
from starlens.plans.changes import insert_absent
from starlens.plans.waiting import WAITING_CREDITS, credits_left_out, with_waits_for
from starlens.schemas import source, star
from starlens.sources.dumps import Delivery
from starlens.sources.scratch import materialize
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables

log = logging.getLogger(__name__)


def backfill_credits(
    sources: SourceTables, delivery: Delivery, store: TableStore
) -> DataFrame:
    """Insert a delivery's new titles and people, then load the pending credits that reference them.

    `sources` are the tables the warehouse was built from. Only the first run scans their credits;
    later runs read the pending credits table. An ID delivered in conflicting versions still gets a
    surrogate key, using one of those versions. Returns each previously pending credit with its
    missing reference (`waited_for`) and whether it was `recovered`.
    """
    pending_credits = _get_pending_credits(sources, store).withColumnRenamed(
        "waits_for", "waited_for"
    )
    late_sources = SourceTables(
        lambda table: latest_per_key(delivery.source_rows(table), table.key)
    )
    late_sources = late_sources.replacing({source.TITLE_PRINCIPALS: pending_credits})
    with store.transaction() as tx:
        map_concurrently(
            store.spark,
            lambda dimension: insert_absent(
                tx, dimension, dimensions.build_dimension_rows(dimension, late_sources)
            ),
            star.FACT_CREDITS.references.values(),
        )
        natural_keys = (
            tx.read(table).select(*table.key)
            for table in (star.DIM_TITLE, star.DIM_PERSON)
        )
        rechecked_credits = materialize(
            with_waits_for(pending_credits, *natural_keys)
        ).rows
        resolved_credits = materialize_for_join(
            rechecked_credits.filter("waits_for IS NULL")
        )
        fact_df = facts.build_credit_facts(
            resolved_credits, facts.prefilter_dimensions(resolved_credits, tx).get
        )
        recovered, remaining = run_concurrently(
            store.spark,
            lambda: insert_absent(tx, star.FACT_CREDITS, fact_df),
            lambda: tx.replace(
                WAITING_CREDITS, rechecked_credits.filter("waits_for IS NOT NULL")
            ),
        )
    log.info("Recovered %d credits; %d still wait", recovered.rows, remaining.rows)
    return rechecked_credits.selectExpr(
        "tconst", "ordering", "nconst", "waited_for", "waits_for IS NULL AS recovered"
    )


def _get_pending_credits(sources: SourceTables, store: TableStore) -> DataFrame:
    if store.has(WAITING_CREDITS):
        return store.read(WAITING_CREDITS)
    return materialize(credits_left_out(sources)).rows
