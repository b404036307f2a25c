"""Exact top-k Jaccard similarity search over sets, without an all-pairs comparison.

Sets are grouped by one element, then by two, and so on, rarest elements first. Any two sets
therefore stay in a common group until its key equals their intersection. Within that group the
smallest sets are the most similar, so only the first few are candidates, regardless of group size.
A set stops being refined and is compared with its entire group as soon as that is cheaper.

Each row stores its set's elements inline, so a pair is scored in the task that generates it and
only each task's top pairs per set are shuffled.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup
from starlens.operators.keys import with_row_index
from starlens.operators.pairs import block_join_on_group
from starlens.operators.ranking import top_per_group
from starlens.sources.scratch import materialize

# Sets larger than this are joined element by element instead of being stored inline as an array.
MAX_INLINE_ELEMENTS = 256

# Approximate cost of shuffling one row to a finer group, measured in pair comparisons.
_PAIRS_PER_ROW = 8


def find_most_similar(members: DataFrame, top_k: int, min_overlap: int) -> DataFrame:
    """Return up to `top_k` `other` sets per `set`, with `place`, `shared` count and `similarity`.

    Pairs must share at least `min_overlap` elements. Ties are broken by `other`, ascending.

    Args:
        members: Distinct rows of `set` and `element`.
    """
    members = materialize(members).rows
    sizes = materialize(members.groupBy("set").agg(F.expr("count(*) AS size"))).rows
    small_sets = sizes.filter(f"size <= {MAX_INLINE_ELEMENTS}")
    large_sets = sizes.filter(f"size > {MAX_INLINE_ELEMENTS}")
    candidate_dfs = list(
        _generate_candidate_pairs(
            materialize(_with_elements(members, small_sets)).rows, top_k, min_overlap
        )
    )
    if not large_sets.isEmpty():
        candidate_dfs.append(
            _join_large_set_pairs(members, large_sets, sizes).filter(
                F.col("shared") >= min_overlap
            )
        )
    directions_expr = "slice(array((one.set, other.set), (other.set, one.set)), 1, IF(mirrored, 2, 1))"
    scored_pairs = union_all(
        candidate_df.selectExpr(
            f"inline({directions_expr}) AS (set, other)",
            "bigint(shared) AS shared",
            "shared / (one.size + other.size - shared) AS similarity",
        )
        for candidate_df in candidate_dfs
    ).filter("set != other")
    return top_per_group(
        scored_pairs, ["set"], [F.desc("similarity"), F.asc("other")], top_k
    )


def _with_elements(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each set as `one`, with its shared `elements` as frequency ranks, rarest first."""
    frequencies = (
        members.groupBy("element").agg(F.expr("count(*) AS uses")).filter("uses > 1")
    )
    ranks = materialize(
        with_row_index(frequencies, "rank", "uses", "element").drop("uses")
    ).rows
    return (
        lookup(lookup(members, ranks, "element"), sizes, "set", probe=members)
        .groupBy("set", "size")
        .agg(F.expr("sort_array(collect_list(rank)) AS elements"))
        .selectExpr("struct(size, set) AS one", "elements")
    )


def _generate_candidate_pairs(
    sets: DataFrame, top_k: int, min_overlap: int
) -> Iterator[DataFrame]:
    """Yield (`one`, `other`) candidates with a `shared` count. `mirrored` pairs apply both ways.

    Within a group, `further` counts a set's remaining, more frequent elements to refine by.
    """
    df = sets.selectExpr("*", "array() AS group", "size(elements) AS further")
    depth = 0
    while True:
        depth += 1
        suffix_expr = "slice(elements, size(elements) - further + 1, further)"
        df = df.selectExpr(
            "*", f"posexplode({suffix_expr}) AS (at, element)"
        ).selectExpr(
            "concat(group, array(element)) AS group",
            "one",
            "elements",
            "further - at - 1 AS further",
        )
        df = df.filter(F.col("further") >= min_overlap - depth)
        group_sizes = (
            df.groupBy("group").agg(F.expr("count(*) AS crowd")).filter("crowd > 1")
        )
        # Just below `min_overlap`, one more step prunes most pairs. Later, all subsets may be needed.
        cost_expr = (
            f"{_PAIRS_PER_ROW} * further"
            if depth == min_overlap - 1
            else "pow(2, further)"
        )
        df = lookup(df, materialize(group_sizes).rows, "group")
        df = materialize(
            df.withColumn("refines", F.expr(f"crowd > {top_k} + {cost_expr}"))
        ).rows

        left_columns = "group", "one", "elements"
        right_df = df.selectExpr(
            "group", "one AS other", "elements AS its", "refines AS mirrored"
        )
        yield _count_shared_elements(
            block_join_on_group(
                df.filter("NOT refines").select(*left_columns), right_df
            ),
            min_overlap,
        )
        df = df.filter("refines")
        if df.isEmpty():
            return
        if depth >= min_overlap:
            # Pairs involving a set that is no longer being refined have already been emitted.
            active_sets = right_df.filter("mirrored").withColumn(
                "mirrored", F.lit(False)
            )
            smallest_sets = top_per_group(
                active_sets, ["group"], [F.col("other")], top_k + 1
            )
            pairs = _count_shared_elements(
                lookup(df.select(*left_columns), smallest_sets, "group"), min_overlap
            )
            yield pairs.filter(F.col("shared") == depth)


def _count_shared_elements(pairs: DataFrame, min_overlap: int) -> DataFrame:
    """Count each pair's overlap, keeping it only in the group of its rarest shared elements."""
    # Exploding a one-item array stops the optimizer from recomputing the intersection per predicate.
    return (
        pairs.selectExpr(
            "*", "explode(array(array_intersect(elements, its))) AS common"
        )
        .filter(
            f"size(common) >= {min_overlap} AND common[size(group) - 1] = element_at(group, -1)"
        )
        .selectExpr("one", "other", "size(common) AS shared", "mirrored")
    )


def _join_large_set_pairs(
    members: DataFrame, large_sets: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Like `_generate_candidate_pairs`, but pair each large set with every set it overlaps."""

    def build_join_side(sets: DataFrame, alias: str) -> DataFrame:
        df = lookup(members, sets, "set")
        return materialize(
            df.selectExpr("element AS group", f"struct(size, set) AS {alias}")
        ).rows

    return (
        block_join_on_group(
            build_join_side(large_sets, "one"), build_join_side(sizes, "other")
        )
        .groupBy("one", "other")
        .agg(F.expr("count(*) AS shared"))
        .withColumn("mirrored", F.col("other.size") <= MAX_INLINE_ELEMENTS)
    )
