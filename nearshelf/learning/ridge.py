"""Learn neighbour weights by fitting a small ridge regression per item."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.learning.least_squares import solve_ridge, stacks
from nearshelf.operators.cooccurrence import count_likes_per_item, find_co_liked_pairs
from nearshelf.operators.joins import spread
from nearshelf.operators.shared_lists import (
    explode_arrays,
    reduce_with_lists,
    with_neighbourhoods,
)
from nearshelf.sources.scratch import materialize


def fit_neighbour_weights(
    ratings: DataFrame, item_lists: DataFrame, penalty: float
) -> DataFrame:
    """Regress each item on its neighbours and return a ``weight`` per (item, neighbour).

    The target is whether a user likes the item, and the features are whether they like each
    neighbour. The normal equations need only pairwise co-occurrence counts, so the size of each
    system depends on the number of neighbours, not the number of users.
    """
    adjacency = spread(
        item_lists.select("item_id", F.col("entries.item_id").alias("ids")), "item_id"
    )
    adjacency = adjacency.select(
        "item_id", F.array_prepend("ids", F.col("item_id")).alias("members")
    )
    members = adjacency.select("*", F.posexplode("members").alias("place", "member"))
    candidate_pairs = members.select("member", F.explode("members")).toDF(
        "item_a", "item_b"
    )
    counts = materialize(_count_shared_users(candidate_pairs, ratings))
    members = with_neighbourhoods(members.drop("members"), "item_id", "member")
    estimated_entries = members.count() * (
        1 + (counts.agg(F.avg(F.size("other"))).first()[0] or 0)
    )
    dtypes = dict(
        item_lists.select("item_id", F.col("entries.item_id")[0].alias("listed")).dtypes
    )

    def solve(table: pa.Table) -> pa.Table:
        return _solve_ridge(table, penalty)

    schema = f"item_id {dtypes['item_id']}, member bigint, weight double"
    weights = reduce_with_lists(
        members, "item_id", counts, estimated_entries, solve, schema, "neighbourhood"
    )
    neighbour_id = F.col("member").cast(dtypes["listed"]).alias("similar_item_id")
    return weights.select("item_id", neighbour_id, round9("weight").alias("weight"))


def _count_shared_users(candidate_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Collect each ``member``'s paired items (``other``) and co-occurrence counts (``shared``).

    Each pair is stored under only one of its items, and each item is also paired with itself.
    """
    pairs = materialize(
        candidate_pairs.filter(F.col("item_a") < F.col("item_b")).distinct()
    )
    counts = find_co_liked_pairs(ratings, pairs).groupBy("item_id", "other").count()
    counts = counts.union(
        count_likes_per_item(ratings).select("item_id", "item_id", "fans")
    )
    entries = F.collect_list(F.struct("other", "count"))
    return counts.groupBy(F.col("item_id").alias("member")).agg(
        entries["other"].alias("other"), entries["count"].alias("shared")
    )


def _solve_ridge(members: pa.Table, penalty: float) -> pa.Table:
    """Build Gram matrices from co-occurrence counts and solve for each neighbour's ``weight``.

    ``members`` must contain all member rows for each item in the batch.
    """
    item_ids = members["item_id"].to_numpy()
    positions = members["place"].to_numpy()
    _, system_ids, sizes = np.unique(item_ids, return_inverse=True, return_counts=True)
    columns = pa.table(
        {"system": system_ids, "other": members["member"], "column": positions}
    )
    rows = members.select(["place", "other", "shared"]).append_column(
        "system", [system_ids]
    )
    entries = explode_arrays(rows, ["other", "shared"])
    entries = entries.join(
        columns, ["system", "other"], join_type="inner", use_threads=False
    )
    system, row, column = (
        entries[name].to_numpy() for name in ("system", "place", "column")
    )
    gram_offsets = np.cumsum(sizes**2) - sizes**2
    weight_offsets = np.cumsum(sizes) - sizes
    flat_grams = np.zeros((sizes**2).sum())
    weights = np.zeros(len(members))
    for i, j in ((row, column), (column, row)):
        flat_grams[gram_offsets[system] + i * sizes[system] + j] = entries[
            "shared"
        ].to_numpy()
    for size, batch in stacks(sizes):
        grams = flat_grams[gram_offsets[batch, None] + np.arange(size**2)].reshape(
            -1, size, size
        )
        solution = solve_ridge(grams, np.full(len(batch), penalty))
        weights[weight_offsets[batch, None] + np.arange(1, size)] = solution
    weighted = members.append_column(
        "weight", [weights[weight_offsets[system_ids] + positions]]
    )
    return weighted.select(["item_id", "member", "weight"]).filter(positions > 0)
