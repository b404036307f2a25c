"""Connected components using graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import lookup, materialize_for_join
from starlens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, a representative node.

    In each iteration, a node points to the lowest-hash node among itself and its neighbours,
    follows that node's pointer one more hop, and is merged into the result. Components with hubs
    converge in a few iterations. Because hash order is effectively random, even a path graph
    shrinks to about a third of its size per iteration.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = []
    while True:
        leader_mappings.append(materialize(_choose_leaders(edges)).rows)
        edges, edge_count = materialize(_merge_nodes(edges, leader_mappings[-1]))
        if not edge_count:
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = lookup(mapping, labels.toDF("leader", "later"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(later, leader) AS leader")
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame) -> DataFrame:
    min_hash_node = "IF(hash(a) < hash(b), a, b)"
    pointers = materialize_for_join(
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
        )
        .groupBy("node")
        .agg(F.expr("min_by(candidate, hash(candidate)) AS nearest"))
    )
    return lookup(pointers, pointers.toDF("nearest", "leader"), "nearest").drop(
        "nearest"
    )


def _merge_nodes(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    merged = lookup(edges, leaders.toDF("a", "x"), "a").drop("a")
    merged = lookup(merged, leaders.toDF("b", "y"), "b", probe=edges, sized=True)
    return (
        merged.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
