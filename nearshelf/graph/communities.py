"""Community detection on the item similarity graph."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9, salt_bucket_id
from nearshelf.graph.components import relabel_by_min_id
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.similarity import symmetrize_pairs
from nearshelf.sources.scratch import materialize, materialize_table

logger = logging.getLogger(__name__)

# Scale cosines to integers so that sums do not depend on summation order.
_WEIGHT_SCALE = 10_000
# One in this many items skips each iteration, so neighbours cannot swap labels indefinitely.
_SKIP_MOVE_MODULUS = 5


def detect_communities(pairs: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``community_id`` (smallest member id) and ``community_size`` per item in ``pairs``.

    Runs the local moving phase of the Louvain method (Blondel et al., 2008) for all items in
    parallel, with cosines as edge weights. Iterates while modularity improves by at least
    ``min_gain``. Labels only propagate along edges, so no community spans multiple connected
    components. Pseudorandom choices are hash-based, so results are deterministic.
    """
    weight = F.ceil(round9("cosine") * _WEIGHT_SCALE).alias("weight")
    edges = materialize(symmetrize_pairs(pairs.select("item_a", "item_b", weight)))
    strengths = edges.groupBy("item_id").agg(F.sum("weight").alias("strength"))
    best_labels = labels = materialize_table(
        strengths.withColumn("label", F.col("item_id"))
    )
    total_strength = labels.agg(F.sum("strength")).first()[0]

    best_modularity, iteration = -math.inf, 0
    while total_strength:
        moves = materialize_table(
            _find_best_moves(edges, labels, total_strength, iteration)
        )
        modularity = moves.agg(F.sum("surplus")).first()[0] / total_strength
        logger.info("Modularity after %d sweeps: %.4f", iteration, modularity)
        if modularity > best_modularity:
            best_labels = labels
        if modularity < best_modularity + min_gain:
            break
        labels = moves.select("item_id", "strength", F.col("next_label").alias("label"))
        best_modularity = modularity
        iteration = iteration + 1
    return relabel_by_min_id(best_labels, "community")


def _find_best_moves(
    edges: DataFrame, labels: DataFrame, total_strength: int, iteration: int
) -> DataFrame:
    """Return each item's ``next_label`` and its current modularity contribution, ``surplus``.

    ``surplus`` is the item's intra-community edge weight minus that expected under the null model.
    """
    neighbour_labels = labels.select(F.col("item_id").alias("similar_item_id"), "label")
    community_weights = (
        lookup_join(edges, neighbour_labels, ["similar_item_id"])
        .select("item_id", "label", "weight")
        .union(labels.select("item_id", "label", F.lit(0)))
        .groupBy("item_id", F.col("label").alias("option"))
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = labels.groupBy(F.col("label").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = lookup_join(
        lookup_join(community_weights, volumes, ["option"]), labels, ["item_id"]
    )

    is_current = F.col("option") == F.col("label")
    strength_fraction = F.col("strength") / total_strength
    volume_without_item = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    if iteration == 0:
        can_move = F.col("option") < F.col("label")
    else:
        can_move = salt_bucket_id(_SKIP_MOVE_MODULUS, "item_id", F.lit(iteration)) > 0
    sort_key = F.struct(
        (F.col("weight") - strength_fraction * volume_without_item).alias("gain"),
        is_current,
        "option",
    )
    return (
        candidates.filter(is_current | can_move)
        .groupBy("item_id", "strength")
        .agg(
            F.max(sort_key)["option"].alias("next_label"),
            F.sum(
                F.when(
                    is_current, F.col("weight") - strength_fraction * F.col("volume")
                )
            ).alias("surplus"),
        )
    )
