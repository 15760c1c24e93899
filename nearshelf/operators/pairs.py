"""Generate all pairs of members within a group, such as the items of one user.

Groups of up to ``BLOCK_SIZE`` rows are paired directly. Larger groups are hash-partitioned into
blocks of about that size. Each block is packed into one row, and each pair of blocks forms a
*tile*. This bounds the memory and work per tile and distributes a large group's blocks and tiles
across the cluster, while still generating each pair exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import salt_bucket_count, salt_bucket_id
from nearshelf.operators.joins import spread

BLOCK_SIZE = 500


def pack_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    member_cols: Sequence[str],
    size: str | None,
    fields: Mapping[str, Column] | None = None,
    first_by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Return one row per tile, with its ``group_cols`` and a sorted ``members`` array.

    Args:
        df: input with one or more rows per group and member.
        group_cols: the columns that identify a group.
        member_cols: the columns that identify a member, followed by any that are constant for it.
        size: the column holding the group's member count or an upper bound on it; None if no
            group is larger than a block.
        fields: aggregates over a member's rows, stored in the member struct.
        first_by: names from ``member_cols`` or ``fields`` to sort members by before their id.
        row_count: estimated row count of ``df``, used to size partitions to fit in task memory.
    """
    fields = fields or {}
    null_side = F.lit(None).cast("boolean").alias("side")
    member_struct = F.struct(
        *dict.fromkeys([*first_by, *member_cols, *fields]), null_side
    )

    def collect_members(subset: DataFrame, *place: str) -> DataFrame:
        subset = spread(subset, *place, grows_to=row_count)
        if fields:
            members = subset.groupBy(*place, *member_cols).agg(
                *(expr.alias(name) for name, expr in fields.items())
            )
        else:
            members = subset.select(*place, *member_cols).distinct()
        return members.groupBy(*place).agg(
            F.sort_array(F.collect_list(member_struct)).alias("members")
        )

    if size is None:
        return collect_members(df, *group_cols)
    large_groups = df.filter(F.col(size) > BLOCK_SIZE).withColumn(
        "blocks", salt_bucket_count(size, BLOCK_SIZE)
    )
    large_groups = large_groups.withColumn(
        "block", salt_bucket_id(F.col("blocks"), *member_cols)
    )
    tiles = _replicate_blocks_to_tiles(
        collect_members(large_groups, *group_cols, "blocks", "block"), group_cols
    )
    return collect_members(
        df.filter(F.col(size) <= BLOCK_SIZE), *group_cols
    ).unionByName(tiles)


def _replicate_blocks_to_tiles(
    blocks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replicate each packed block to its tiles and tag its members with their ``side``."""
    block = F.col("block")
    other_block = F.col("other")
    tile_keys = {
        "low": F.least(block, other_block),
        "high": F.greatest(block, other_block),
    }
    side = F.when(block != other_block, block < other_block)
    tagged_members = F.transform(
        "members", lambda member: member.withField("side", side)
    )
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        spread(replicated.withColumns(tile_keys), *group_cols, *tile_keys)
        .groupBy(*group_cols, *tile_keys)
        .agg(F.sort_array(F.flatten(F.collect_list(tagged_members))).alias("members"))
        .drop(*tile_keys)
    )


def is_paired_in_tile(a: Column, b: Column) -> Column:
    """Return whether two members pair in this tile; same-block pairs belong to a diagonal tile."""
    return F.coalesce(a["side"] != b["side"], F.lit(True))


def slice_after(values: Column | str, place: Column) -> Column:
    """Return the array elements after the zero-based index ``place``."""
    return F.slice(values, place + 2, F.size(values))


def build_partner_lists(tiles: DataFrame) -> DataFrame:
    """Return one row per tile member ``a``, with the later members it pairs with as ``partners``."""
    a = F.col("a")
    later_members = slice_after("members", F.col("place"))
    partners = F.when(a["side"].isNull(), later_members).otherwise(
        F.filter(later_members, lambda b: is_paired_in_tile(a, b))
    )
    exploded = tiles.select("*", F.posexplode("members").alias("place", "a"))
    return exploded.withColumn("partners", partners).drop("members", "place")


def explode_pairs(partner_lists: DataFrame) -> DataFrame:
    """Explode ``build_partner_lists`` output into rows of ``a`` and partner ``b`` at ``place``."""
    pairs = partner_lists.select(
        "*", F.posexplode_outer("partners").alias("place", "b")
    )
    return pairs.drop("partners").filter(F.col("place").isNotNull())
