"""Bridge tables for the multivalued attributes that the star schema truncates or omits.

Each row links an owner (a title or person) to one item in its list. Weights sum to 1 per owner, so
a weighted total over a bridge counts every owner once.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.schemas import source, staged, star
from starlens.schemas.table import Table
from starlens.sources.scratch import materialize
from starlens.sources.store import TableStore, TableView, Transaction
from starlens.sources.tables import SourceTables

log = logging.getLogger(__name__)


class Bridge(NamedTuple):
    """An array column with its owner dimension and item dimension (None for plain-text items)."""

    origin: Table
    column: str
    owners: Table
    items: Table | None = None

    @property
    def name(self) -> str:
        return staged.to_staged_column(self.column)

    @property
    def table(self) -> Table:
        key_types = {self.owners.surrogate: "bigint"}
        key_types |= (
            {self.items.surrogate: "bigint"} if self.items else {"item": "string"}
        )
        column_types = {**key_types, "item_no": "int", "weight": "double"}
        return Table(
            f"{star.BRIDGE_PREFIX}_{self.name}", column_types, tuple(key_types)
        )


BRIDGES = (
    Bridge(source.TITLE_BASICS, "genres", star.DIM_TITLE),
    Bridge(source.CREW, "directors", star.DIM_TITLE, star.DIM_PERSON),
    Bridge(source.CREW, "writers", star.DIM_TITLE, star.DIM_PERSON),
    Bridge(source.NAME_BASICS, "primary_profession", star.DIM_PERSON),
    Bridge(source.NAME_BASICS, "known_for_titles", star.DIM_PERSON, star.DIM_TITLE),
)


def build_bridges(sources: SourceTables, store: TableStore) -> dict[str, int]:
    """Overwrite all bridges and return per-bridge counts of items with no matching title or person.

    Duplicate items in a list keep their first position, and empty items are dropped.
    """
    with store.transaction() as tx:
        unmatched_counts = map_concurrently(
            store.spark, lambda bridge: _write_bridge(bridge, sources, tx), BRIDGES
        )
    for bridge, count in zip(BRIDGES, unmatched_counts):
        log.info("%d items of %s have no title or person", count, bridge.name)
    return {bridge.name: count for bridge, count in zip(BRIDGES, unmatched_counts)}


def denormalize_bridges(tables: TableView) -> DataFrame:
    """Return the union of all bridges, with natural keys in place of surrogate keys."""

    def denormalize_bridge(bridge: Bridge) -> DataFrame:
        df = bridge_df = tables.read(bridge.table)
        for dimension, id_column in _linked(bridge):
            df = lookup(
                df,
                _ids(tables, dimension, id_column),
                dimension.surrogate,
                probe=bridge_df,
            )
        list_name = F.lit(bridge.name).alias("list_name")
        return df.select(list_name, "owner_id", "item", "item_no", "weight")

    return union_all(map(denormalize_bridge, BRIDGES))


def _write_bridge(bridge: Bridge, sources: SourceTables, tx: Transaction) -> int:
    df = exploded_df = (
        sources[bridge.origin]
        .withColumnRenamed(bridge.origin.key[0], "owner_id")
        .selectExpr("owner_id", f"posexplode({bridge.column}) AS (position, item)")
        .filter("item != ''")
    )
    for dimension, id_column in _linked(bridge):
        df = lookup(
            df, _ids(tx, dimension, id_column), id_column, "left", probe=exploded_df
        )
    materialized = materialize(df.select(*bridge.table.key, "position"))
    matched_df = materialized.rows.dropna()
    links = matched_df.groupBy(*bridge.table.key).agg(
        F.expr("min(position) + 1 AS item_no")
    )
    weights = links.groupBy(bridge.owners.surrogate).agg(
        F.expr("1 / count(item_no) AS weight")
    )
    tx.replace(
        bridge.table, lookup(links, weights, bridge.owners.surrogate, probe=matched_df)
    )
    return materialized.size - matched_df.count()


def _linked(bridge: Bridge) -> list[tuple[Table, str]]:
    return [
        (bridge.owners, "owner_id"),
        *([(bridge.items, "item")] if bridge.items else []),
    ]


def _ids(tables: TableView, dimension: Table, alias: str) -> DataFrame:
    return tables.read(dimension).selectExpr(
        dimension.surrogate, f"{dimension.key[0]} AS {alias}"
    )
