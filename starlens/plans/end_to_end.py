"""End-to-end pipeline from a raw delivery to a new warehouse."""

from starlens.concurrency import run_concurrently
from starlens.plans import warehouse
from starlens.plans.source_tables import write_source_tables
from starlens.sources.dumps import REJECTED_LINES, Delivery
from starlens.sources.store import TableStore
from starlens.sources.tables import SourceTables


def dumps_to_warehouse(delivery: Delivery, location: str) -> TableStore:
    """Build `<location>/sources` and `<location>/warehouse`, and return the warehouse store.

    Rejected lines and key conflicts are stored with the source tables. No staged tables are written.
    """
    spark = delivery.lines.sparkSession
    source_store = TableStore(spark, f"{location}/sources")
    with source_store.transaction() as tx:
        run_concurrently(
            spark,
            lambda: write_source_tables(SourceTables(delivery.source_rows), tx),
            lambda: tx.replace(REJECTED_LINES, delivery.rejected()),
        )
    warehouse_store = TableStore(spark, f"{location}/warehouse")
    warehouse.rebuild(SourceTables(source_store.read), warehouse_store)
    return warehouse_store
