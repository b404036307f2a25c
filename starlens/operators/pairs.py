"""Find member pairs that share many groups, without generating all pairs in large groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.frames import union_all
from starlens.operators.joins import lookup, shuffle_partitions
from starlens.operators.ranking import top_per_group
from starlens.sources.scratch import materialize

# Target number of rows per block on each side of a block join.
BLOCK_ROWS = 256


def find_shared_groups(
    members: DataFrame, min_shared: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per `leader`, `follower` and shared `group`.

    Results are complete for pairs that share at least `min_shared` groups; other pairs may be
    incomplete. Members with fewer groups are dropped first, then prefix filtering is applied. Each
    member's `min_shared` - 1 largest groups form its suffix and the rest its prefix. A qualifying
    pair's smallest shared group is always in both prefixes, so joining the prefixes generates the
    candidate pairs. Suffix groups are then probed only for those candidates.

    Args:
        members: Distinct rows of `group`, `member` and the `leads` flag. Any other columns are
            group attributes and are passed through.
    """
    members = materialize(members).rows
    member_key = ["member", "leads"]
    eligible = (
        members.groupBy(*member_key)
        .count()
        .filter(F.col("count") >= min_shared)
        .drop("count")
    )
    members = materialize(lookup(members, materialize(eligible).rows, member_key)).rows
    pair_counts = members.groupBy("group").agg(
        F.expr("count_if(leads) * count_if(NOT leads) AS pairs")
    )
    ranking_args = (
        lookup(members, pair_counts, "group"),
        member_key,
        [F.desc("pairs"), F.asc("group")],
    )
    suffix_df = materialize(
        top_per_group(*ranking_args, min_shared - 1).select(*members.columns)
    ).rows
    prefix_df = materialize(
        members.join(suffix_df, ["group", *member_key], "left_anti")
    ).rows

    followers = _select_pair_side(prefix_df, "follower").select("group", "follower")
    prefix_matches = materialize(
        block_join_on_group(
            _select_pair_side(prefix_df, "leader"), followers, block_rows
        )
    ).rows
    candidate_pairs = materialize(
        prefix_matches.select("leader", "follower").distinct()
    ).rows

    def probe_suffix(side: str, other_side: str, other_members: DataFrame) -> DataFrame:
        probes = lookup(candidate_pairs, _select_pair_side(suffix_df, side), side)
        return probes.join(
            _select_pair_side(other_members, other_side),
            ["group", other_side],
            "left_semi",
        )

    suffix_matches = probe_suffix("leader", "follower", members), probe_suffix(
        "follower", "leader", prefix_df
    )
    return union_all([prefix_matches, *suffix_matches])


def block_join_on_group(
    left: DataFrame, right: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Join two tables of distinct rows on `group`, where either side of a group may be large.

    A large side is split into blocks based on its exact row count, and each pair of blocks is
    joined independently. Both tables are read twice.
    """
    sides = left.selectExpr("group", "true AS left").union(
        right.selectExpr("group", "false")
    )
    large_groups, large_group_count = materialize(
        sides.groupBy("group")
        .agg(
            F.expr(f"ceil(count_if(left) / {block_rows}) AS left_blocks"),
            F.expr(f"ceil(count_if(NOT left) / {block_rows}) AS right_blocks"),
        )
        .filter("greatest(left_blocks, right_blocks) > 1")
    )
    if not large_group_count:
        return left.join(right, "group")

    block_cols = ["left_block", "right_block"]

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = lookup(df, large_groups, "group", "left").selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), nvl({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, greatest({other_side}_blocks - 1, 0))) AS {other_side}_block",
        )
        # The join has high fan-out, so fix the partition count to stop AQE coalescing small inputs.
        return replicated.repartition(shuffle_partitions(df), "group", *block_cols)

    left = assign_blocks(left, "left", "right")
    right = assign_blocks(right, "right", "left")
    return left.join(right, ["group", *block_cols]).drop(*block_cols)


def _select_pair_side(members: DataFrame, side: str) -> DataFrame:
    side_members = members.filter(F.col("leads") == (side == "leader"))
    return side_members.drop("leads").withColumnRenamed("member", side)
