"""Breadth-first search (BFS) over people connected by shared titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.operators.frames import create_literal_df, union_all
from starlens.operators.joins import (
    MAX_FILTER_VALUES,
    collect_values_if_small,
    fits_broadcast,
    lookup,
    materialize_for_join,
)
from starlens.sources.scratch import Materialized, materialize

# Prune visited edges when the frontier has at least one person per this many edges, or when the
# step has to shuffle the edges anyway.
EDGES_PER_PERSON_TO_PRUNE = 100

# Sorting the edges costs about as much as this many steps with a full scan.
THIN_STEPS_TO_SORT = 4

# Driver-side traversal materializes its results after visiting this many people.
WALKED_PEOPLE = 50_000

# Compact the intermediate result tables when there are more than this many.
MAX_PARTS = 32


def compute_hop_distances(edges: Materialized, start_nodes: DataFrame) -> DataFrame:
    """Return the hop `distance` of each `person` reachable from the start nodes.

    Each step materializes only newly visited people. The graph is undirected, so any other
    neighbour belongs to one of the previous two levels. Once the search has passed the dense core
    of the graph, later steps read only the few edges of unvisited titles. If the frontier stays
    small, as on a long path, the edges are sorted once so each step reads only the edges it needs.

    Args:
        edges: Distinct rows of `person` and `title`.
        start_nodes: Distinct rows of `person`.
    """
    parts = [materialize(start_nodes.selectExpr("person", "0 AS distance"))]
    distance, frontier_size, small_frontier_steps, sorted_edges = (
        0,
        parts[0].size,
        0,
        None,
    )

    def get_level(depth: int) -> DataFrame:
        recent = union_all(part.rows for part in parts[-2:])
        return recent.filter(F.col("distance") == depth).select("person")

    while frontier_size:
        small_frontier_steps = (
            small_frontier_steps + 1 if frontier_size <= MAX_FILTER_VALUES else 0
        )
        new_levels = []
        if small_frontier_steps > (0 if sorted_edges else THIN_STEPS_TO_SORT):
            sorted_edges = sorted_edges or _SortedEdges(edges.rows)
            new_levels = sorted_edges.walk(get_level(distance - 1), get_level(distance))
        if new_levels:
            rows = [
                {"person": person, "distance": depth}
                for depth, people in enumerate(new_levels, distance + 1)
                for person in people
            ]
            schema = f"person {dict(start_nodes.dtypes)['person']}, distance int"
            parts.append(
                materialize(create_literal_df(start_nodes.sparkSession, rows, schema))
            )
            distance, frontier_size = distance + len(new_levels), len(new_levels[-1])
        else:
            neighbours, edges = _step(edges, get_level(distance), frontier_size)
            unvisited = neighbours.join(
                get_level(distance).union(get_level(distance - 1)),
                "person",
                "left_anti",
            )
            parts.append(
                materialize(
                    unvisited.selectExpr("person", f"{distance + 1} AS distance")
                )
            )
            distance, frontier_size = distance + 1, parts[-1].size
        if len(parts) > MAX_PARTS:
            parts[:-2] = [materialize(union_all(part.rows for part in parts[:-2]))]
    return union_all(part.rows for part in parts)


def _step(
    edges: Materialized, people: DataFrame, count: int
) -> tuple[DataFrame, Materialized]:
    """Return everyone who shares a title with `people`, and the edges needed by later steps."""
    titles = materialize_for_join(
        lookup(edges.rows, people, "person", "left_semi").select("title").distinct()
    )
    if fits_broadcast(edges.rows) or (
        count * EDGES_PER_PERSON_TO_PRUNE < edges.size and fits_broadcast(titles)
    ):
        return (
            lookup(edges.rows, titles, "title", "left_semi")
            .select("person")
            .distinct(),
            edges,
        )
    # Null out the title of visited edges so that a single join produces both results.
    flagged = lookup(
        edges.rows, titles.withColumn("spent", F.lit(True)), "title", "left"
    )
    flagged = materialize(
        flagged.selectExpr("person", "IF(spent, NULL, title) AS title")
    ).rows
    visited = flagged.filter("title IS NULL")
    remaining = flagged.filter("title IS NOT NULL")
    return visited.select("person").distinct(), Materialized(
        remaining, remaining.count()
    )


class _SortedEdges:
    """Copies of the edges range-partitioned by person and by title, so filters skip most files."""

    def __init__(self, edges: DataFrame):
        def materialize_sorted(column: str) -> DataFrame:
            return materialize(
                edges.repartitionByRange(column).sortWithinPartitions(column)
            ).rows

        columns = "person", "title"
        self._by = dict(
            zip(
                columns,
                map_concurrently(edges.sparkSession, materialize_sorted, columns),
            )
        )

    def walk(self, previous_level: DataFrame, frontier: DataFrame) -> list[set]:
        """Return the people in each subsequent BFS level while the keys fit in an IN filter."""
        levels = [
            collect_values_if_small(people, "person")
            for people in (previous_level, frontier)
        ]
        if None in levels:
            return []
        visited_count = 0
        while levels[-1] and visited_count < WALKED_PEOPLE:
            titles = self._linked("person", levels[-1], "title")
            if (
                titles is None
                or (neighbours := self._linked("title", titles, "person")) is None
            ):
                break
            levels.append(set(neighbours).difference(*levels[-2:]))
            visited_count += len(levels[-1])
        return levels[2:]

    def _linked(self, column: str, keys: list | set, other: str) -> list | None:
        return collect_values_if_small(
            self._by[column].filter(F.col(column).isin(list(keys))), other
        )
