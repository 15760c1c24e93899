"""K-core filtering of the bipartite user-item graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.filters import get_max_scores, positive_interactions
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Broadcast up to this many pruned nodes; larger sets use a shuffle join.
MAX_BROADCAST_NODES = 500_000


def find_k_core(
    interactions: DataFrame, min_user_items: int, min_item_users: int
) -> DataFrame:
    """Return the largest set of likes in which every user and item meets its minimum degree.

    Nodes below their minimum degree are pruned iteratively until none remain. The edge list is
    never rewritten: each iteration only decrements the degrees of the pruned nodes' neighbours.
    """
    likes = materialize(get_max_scores(positive_interactions(interactions)))
    edge_structs = [
        F.struct(
            F.lit(is_user).alias("is_user"),
            F.col(src).alias("node"),
            F.col(dst).alias("partner"),
        )
        for is_user, src, dst in (
            (True, "user_id", "item_id"),
            (False, "item_id", "user_id"),
        )
    ]
    edges = likes.select(F.inline(F.array(*edge_structs)))
    node_keys = ["is_user", "node"]
    is_below_min_degree = F.col("degree") < F.when(
        F.col("is_user"), min_user_items
    ).otherwise(min_item_users)

    degrees = materialize(edges.groupBy(*node_keys).agg(F.count("*").alias("degree")))
    while pruned_count := degrees.filter(is_below_min_degree).count():
        logger.info("Peeling off %d users and items", pruned_count)
        pruned_nodes = degrees.filter(is_below_min_degree).select(*node_keys)
        if pruned_count <= MAX_BROADCAST_NODES:
            pruned_nodes = F.broadcast(pruned_nodes)
        degree_deltas = lookup_join(edges, pruned_nodes, node_keys, "semi").select(
            ~F.col("is_user"), "partner", F.lit(-1)
        )
        degrees = materialize(
            degrees.filter(~is_below_min_degree)
            .union(degree_deltas)
            .groupBy(*node_keys)
            .agg(F.sum("degree").alias("degree"))
            .filter(F.col("degree") > 0)
        )

    for is_user, key in ((True, "user_id"), (False, "item_id")):
        core_nodes = degrees.filter(F.col("is_user") == is_user).select(
            F.col("node").alias(key)
        )
        likes = lookup_join(likes, core_nodes, [key], "semi")
    return likes
