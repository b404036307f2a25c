"""PageRank on the undirected graph of people and titles."""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.joins import HotKeys
from starlens.sources.scratch import Materialized, materialize

ITERATIONS = 20
DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 4

# Contributions are partially aggregated by receiver on the map side, so larger tasks shuffle less.
MIN_EDGES_PER_TASK = 100_000
MAX_EDGES_PER_TASK = 4_000_000

# Maximum scores per task for a shuffle hash join. Above this, use sort-merge, which can spill.
MAX_HASHED_NODES = 2_000_000


def compute_person_scores(
    edges: Materialized, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the `degree` and PageRank `score` per `person` after a fixed number of iterations.

    All nodes start at 1/N and are updated synchronously. The graph is bipartite, so the final
    person scores depend only on the previous iteration's title scores, which depend only on the
    person scores before that, and so on. Computing one side per iteration halves the work.

    Args:
        edges: Distinct rows of `person` and `title`.
    """
    degree = F.expr("count(*) AS degree")
    people, titles = (
        materialize(edges.rows.groupBy(key).agg(degree)) for key in ("person", "title")
    )
    node_count = people.size + titles.size
    initial_score = 1 / max(node_count, 1)
    score = F.expr(
        f"{(1 - damping) * initial_score}D + {damping}D * sum(share) AS score"
    )

    with (
        closing(
            _PartitionedEdges(edges, node_count, people.rows, "person", "title")
        ) as to_titles,
        closing(
            _PartitionedEdges(edges, node_count, titles.rows, "title", "person")
        ) as to_people,
    ):
        direction = to_people if iterations % 2 else to_titles
        scores = direction.degrees.select(
            direction.sender, F.lit(initial_score).alias("score")
        )
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores).rows
            scores = direction.send(scores).groupBy(direction.receiver).agg(score)
            direction = to_people if direction is to_titles else to_titles
        return materialize(people.rows.join(scores, "person")).rows


class _PartitionedEdges:
    """Edges partitioned by sender and cached to avoid shuffling them on every iteration.

    Sender degrees are co-partitioned and cached too, so only scores are shuffled. Edges of
    high-degree nodes are salted across tasks. A lost partition is recomputed from the edge files.
    """

    def __init__(
        self,
        edges: Materialized,
        node_count: int,
        degrees: DataFrame,
        sender: str,
        receiver: str,
    ):
        self.degrees = degrees
        self.sender = sender
        self.receiver = receiver
        self._hubs = HotKeys.of(edges.rows, [sender])
        cores = edges.rows.sparkSession.sparkContext.defaultParallelism
        min_tasks = min(cores, edges.size // MIN_EDGES_PER_TASK + 2)
        self._tasks = max(min_tasks, edges.size // MAX_EDGES_PER_TASK + 1)
        self._strategy = (
            "shuffle_hash" if node_count <= self._tasks * MAX_HASHED_NODES else "merge"
        )
        self._degrees = self._partitioned(self._hubs.replicate(degrees)).persist()
        partitioned_edges = self._partitioned(self._hubs.spread(edges.rows))
        # Sorting keeps a sender's identical contributions adjacent, improving shuffle compression.
        self._edges = partitioned_edges.sortWithinPartitions(
            *self._hubs.join_columns
        ).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        for cached in (self._degrees, self._edges):
            cached.count()

    def send(self, scores: DataFrame) -> DataFrame:
        """Return the edges with a `share` column: the sender's score divided by its degree."""
        join_keys = self._hubs.join_columns
        partitioned_scores = self._partitioned(self._hubs.replicate(scores)).hint(
            self._strategy
        )
        contributions = self._degrees.join(partitioned_scores, join_keys).selectExpr(
            *join_keys, "score / degree AS share"
        )
        return self._edges.join(contributions.hint(self._strategy), join_keys)

    def close(self) -> None:
        self._edges.unpersist()
        self._degrees.unpersist()

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._tasks, *self._hubs.join_columns)
