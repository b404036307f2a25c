"""Subword tokenization over a relational lattice in pure Spark SQL.

All substrings up to the maximum piece length are joined to the piece table. A word's matches form
the edges of its lattice, and a Viterbi aggregation keeps the best path to each position.

For unigram models, the best path has the highest total score. BPE models use merge ranks, and
summing those would not reproduce their token ids. Instead, an edge replaces the current best edge
if and only if BPE would merge the current one into it. The best path to each position therefore
matches the tokenizer library's encoding of that prefix.
"""

from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of words per task when grouping edges.
WORDS_PER_TASK = 25_000

_PATH_SCORE_SQL = "state.settled[edge.stop - edge.length].score + edge.piece.score"

# The edge's right half must be the current best edge. Its left half must still be the preceding
# symbol when the right half is formed, and remain so until the merge's rank is reached.
_LEFT_PIECE_SQL = "state.settled[edge.stop - state.edge.length].edge.piece"
_BPE_MERGE_CONDITION_SQL = f"""state.edge.length = edge.piece.right
    AND edge.piece.rank < get({_LEFT_PIECE_SQL}.waits_for, edge.length - state.edge.length)
    AND edge.piece.ready < get({_LEFT_PIECE_SQL}.grows_at, edge.length - state.edge.length)"""

_BACKTRACK_SQL = """aggregate(
    reverse(state.settled),
    struct(state.edge.stop - state.edge.length AS start, array(state.edge.piece.id) AS ids),
    (path, node) -> IF(
        node.edge.stop = path.start,
        struct(path.start - node.edge.length AS start,
               array_prepend(path.ids, node.edge.piece.id) AS ids),
        path)).ids"""

# Edges are sorted by end position, then by ascending length. The state holds the best edge into the
# current position and its path score; `settled` holds the same for each earlier position.
_VITERBI_SQL = f"""aggregate(
    sort_array(edges),
    struct(array_repeat(struct(0D AS score, get(edges, -1) AS edge), 0) AS settled,
           0D AS score, get(edges, -1) AS edge),
    (state, edge) -> CASE
        WHEN edge.length = 1
        THEN struct(array_append(state.settled, struct(state.score, state.edge)) AS settled,
                    state.score + edge.piece.score AS score, edge AS edge)
        WHEN IF(edge.piece.rank IS NULL, {_PATH_SCORE_SQL} > state.score, {_BPE_MERGE_CONDITION_SQL})
        THEN struct(state.settled AS settled, {_PATH_SCORE_SQL} AS score, edge AS edge)
        ELSE state END,
    state -> {_BACKTRACK_SQL})"""


def with_piece_ids(words_df: DataFrame, count: int, pieces: pa.Table) -> DataFrame:
    """Add an `ids` column with the piece ids of each distinct `word`.

    Every character in a word must itself be a piece. Words that match no piece are dropped.

    Args:
        count: The approximate number of words.
        pieces: The model's piece table. It is broadcast because the vocabulary size bounds it.
    """
    spark = words_df.sparkSession
    max_piece_length = pc.max(pc.utf8_length(pieces["text"])).as_py()
    num_partitions = max(
        ceil(count / WORDS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    # Edges stay in their word's partition, so the groupBy needs no shuffle. It does sort them, and
    # using a hash as the leading key makes that sort cheap.
    return (
        words_df.repartition(num_partitions, "word")
        .selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*", f"explode(sequence(1, least(stop, {max_piece_length}))) AS length"
        )
        .selectExpr("*", "substring(word, stop - length + 1, length) AS text")
        .join(F.broadcast(spark.createDataFrame(pieces)), "text")
        .groupBy(F.xxhash64("word"), *words_df.columns)
        .agg(F.expr("collect_list(struct(stop, length, piece)) AS edges"))
        .select(*words_df.columns, F.expr(_VITERBI_SQL).alias("ids"))
    )
