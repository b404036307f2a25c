"""Collaboration graph over shared titles: connected components, hop distances and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.concurrency import map_concurrently
from starlens.network.components import connected_components
from starlens.network.distances import compute_hop_distances
from starlens.network.influence import DAMPING, ITERATIONS, compute_person_scores
from starlens.operators.joins import lookup
from starlens.reports.catalogue import Catalogue
from starlens.reports.people import DEFAULT_NAME
from starlens.sources.scratch import checkpoint, materialize


class CreditGraph:
    """A bipartite graph with one edge for each known person and title linked by a credit.

    Node IDs are assigned once, people from 0 up and titles from -1 down, so that the iterative
    algorithms operate on integers. The graph can be reused across queries.
    """

    def __init__(self, catalogue: Catalogue):
        node_id = F.monotonically_increasing_id()
        titles = catalogue.titles.select("title_key", (-1 - node_id).alias("title"))
        people = catalogue.people.withColumn("person", node_id)
        titles, self._people = map_concurrently(
            people.sparkSession, checkpoint, [titles, people]
        )
        credits = lookup(catalogue.credits, titles, "title_key", sized=True)
        # Deduplicate here to reuse the partitioning from the title join.
        credits = credits.select("title_key", "person_key", "title").distinct()
        person_ids = self._people.select("person_key", "person")
        edges = lookup(credits, person_ids, "person_key", probe=catalogue.credits)
        self._edges = materialize(edges.select("person", "title"))

    def components(self) -> DataFrame:
        """Return the ID (minimum `nconst`) and size of each credited person's connected component."""
        labels = connected_components(self._edges.rows).toDF("person", "component")
        members = materialize(self._with_ids(labels.filter("person >= 0"))).rows
        component_stats = members.groupBy("component").agg(
            F.expr("min(nconst) AS component_id"), F.expr("count(*) AS component_size")
        )
        return lookup(members, component_stats, "component").drop("component")

    def distances_from(self, name: str = DEFAULT_NAME) -> DataFrame:
        """Return each reachable person's degrees of separation from the people named `name`."""
        source_nodes = self._people.filter(F.col("primary_name") == name).select(
            "person"
        )
        return self._with_ids(compute_hop_distances(self._edges, source_nodes))

    def influence(
        self, iterations: int = ITERATIONS, damping: float = DAMPING
    ) -> DataFrame:
        """Return each credited person's number of `titles` and PageRank `score`."""
        scores = compute_person_scores(self._edges, iterations, damping)
        return self._with_ids(scores).withColumnRenamed("degree", "titles")

    def _with_ids(self, df: DataFrame) -> DataFrame:
        return self._people.select("person", "nconst").join(df, "person").drop("person")
