"""Root ancestor resolution for the title hierarchy."""

from pyspark.sql import DataFrame

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup, materialize_for_join
from starlens.schemas import source
from starlens.sources.scratch import materialize
from starlens.sources.tables import SourceTables


def title_root_parents(sources: SourceTables) -> DataFrame:
    """Return each episode's root title, its depth, and whether the root is a known title.

    If the parent chain leads to a cycle, `loops` is true and those three columns are null.
    """
    edges = sources[source.EPISODE].selectExpr(
        "tconst AS node", "parent_tconst AS ancestor"
    )
    titles = sources[source.TITLE_BASICS].selectExpr(
        "tconst AS ancestor", "true AS known"
    )
    rooted, cyclic = find_roots(edges)
    resolved = lookup(rooted, titles, "ancestor", "left").selectExpr(
        "node AS tconst",
        "ancestor AS root_tconst",
        "int(depth) AS depth",
        "known IS NOT NULL AS root_known",
        "false AS loops",
    )
    return union_all([resolved, cyclic.selectExpr("node AS tconst", "true AS loops")])


def find_roots(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split nodes into those with a root (`node`, `ancestor`, `depth`) and those without.

    Uses pointer jumping: each iteration doubles the distance an unresolved node's pointer covers,
    so a path of n edges takes log n iterations. Resolved nodes are not updated again. On an acyclic
    path, the unresolved node closest to the root is always resolved, so if an iteration makes no
    progress, all remaining nodes lead to cycles.

    Args:
        edges: One row per `node`, with its parent as `ancestor`.
    """
    children = edges.selectExpr("node AS ancestor", "true AS has_parent")
    pointers, row_count = materialize(
        lookup(edges, children, "ancestor", "left").selectExpr(
            "node", "ancestor", "1L AS depth", "has_parent IS NULL AS finished"
        )
    )
    root_children = pointers.filter("finished")
    unresolved = materialize_for_join(pointers.filter("NOT finished"))
    # Nearly all nodes are direct children of a root. The loop only needs those that are parents.
    parents = unresolved.selectExpr("ancestor AS node").distinct()
    internal_nodes = materialize_for_join(
        root_children.join(parents, "node", "left_semi")
    )
    resolved_parts = []
    while True:
        previous_count = row_count
        ancestors = union_all([internal_nodes, *resolved_parts, unresolved])
        pointers, row_count = materialize(_jump_pointers(unresolved, ancestors))
        if row_count in (0, previous_count):
            return union_all([root_children, *resolved_parts]).drop(
                "finished"
            ), unresolved.select("node")
        resolved_parts.append(pointers.filter("finished"))
        unresolved = pointers.filter("NOT finished")


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestors = pointers.toDF("ancestor", "next", "further", "finished")
    return lookup(unresolved.drop("finished"), ancestors, "ancestor").selectExpr(
        "node", "next AS ancestor", "depth + further AS depth", "finished"
    )
