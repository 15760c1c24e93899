"""Find highly similar items across all users without enumerating every pair for heavy users.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with users ordered by activity. Heavy users
are bucketed into power-of-two tiers by item count. An item's *tail* at a tier is the norm of its
unit vector restricted to that tier and higher ones. The cosine of two items is at most the
product of their tails at the tier of their least active shared user. Heavy users therefore
generate only the few candidate pairs with a large tail product, and are otherwise used only to
complete the cosines of candidates generated by other users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import ROUNDING_TOLERANCE, round9
from nearshelf.operators.filters import get_max_scores, positive_interactions
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.pairs import pack_tiles, build_partner_lists, explode_pairs
from nearshelf.sources.scratch import materialize


def strong_item_pairs(
    interactions: DataFrame, min_users: int, min_cosine: float, heavy_above: int = 64
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``cosine`` is at least ``min_cosine``.

    Cosines use the maximum positive score per user and item, and are exact to 9 decimals. Every
    qualifying pair of items with at least ``min_users`` users each is returned. Users with more
    than ``heavy_above`` items are treated as heavy, which affects only the execution plan.
    """
    likes = get_max_scores(positive_interactions(interactions))
    likes = materialize(likes.withColumn("score", F.col("score").cast("double")))
    tiered_likes = materialize(_with_tier_stats(likes, min_users, heavy_above))
    candidates = materialize(_generate_candidate_pairs(tiered_likes, min_cosine))

    heavy_likes = tiered_likes.filter(F.col("tier") > 0).select(
        "user_id", "item_id", "score"
    )
    first_scores = lookup_join(
        candidates, heavy_likes.toDF("user_id", "first", "first_score"), ["first"]
    )
    heavy_dot_products = (
        lookup_join(
            first_scores,
            heavy_likes.toDF("user_id", "second", "second_score"),
            ["user_id", "second"],
        )
        .groupBy("first", "second")
        .agg(F.sum(F.col("first_score") * F.col("second_score")).alias("heavy_dot"))
    )
    cosine = round9((F.col("light_dot") + F.zeroifnull("heavy_dot")) / F.col("norms"))
    return (
        candidates.join(heavy_dot_products, ["first", "second"], "left")
        .select(
            F.least("first", "second").alias("item_a"),
            F.greatest("first", "second").alias("item_b"),
            cosine.alias("cosine"),
        )
        .filter(F.col("cosine") >= min_cosine)
    )


def _with_tier_stats(likes: DataFrame, min_users: int, heavy_above: int) -> DataFrame:
    """Add the user's ``tier`` (0 if light), the item's ``tail`` at that tier, and item totals."""
    item_count = F.count("*")
    tier = F.when(item_count > heavy_above, F.ceil(F.log2(item_count))).otherwise(0)
    tiered_likes = lookup_join(
        likes, likes.groupBy("user_id").agg(tier.alias("tier")), ["user_id"]
    )

    item_window = Window.partitionBy("item_id")
    is_heavy = (F.col("tier") > 0).cast("int")
    norm_sq = F.sum("squares").over(item_window)
    tier_stats = (
        tiered_likes.groupBy("item_id", "tier")
        .agg(
            F.count("*").alias("users"),
            F.sum(F.col("score") * F.col("score")).alias("squares"),
        )
        .select(
            "item_id",
            "tier",
            norm_sq.alias("norm_sq"),
            F.sqrt(
                F.sum("squares").over(item_window.orderBy(F.desc("tier"))) / norm_sq
            ).alias("tail"),
            F.sum(is_heavy * F.col("squares")).over(item_window).alias("heavy_sq"),
            F.sum(is_heavy * F.col("users")).over(item_window).alias("heavy_users"),
            F.sum("users").over(item_window).alias("all_users"),
        )
        .filter(F.col("all_users") >= min_users)
    )
    return lookup_join(tiered_likes, tier_stats.drop("all_users"), ["item_id", "tier"])


def _generate_candidate_pairs(tiered_likes: DataFrame, min_cosine: float) -> DataFrame:
    """Return pairs, with their ``light_dot``, whose cosine upper bound meets ``min_cosine``.

    ``first`` is the item with fewer heavy users, which makes the heavy-user join cheaper.
    """
    prefix_likes = tiered_likes.filter(F.col("tail") >= min_cosine - ROUNDING_TOLERANCE)
    prefix_likes = lookup_join(
        prefix_likes, prefix_likes.groupBy("user_id").count(), ["user_id"]
    )
    factor_cols = ["score", "tail", "norm_sq", "heavy_sq"]
    member_cols = ["item_id", "heavy_users", *factor_cols]
    tiles = pack_tiles(
        prefix_likes,
        ["user_id", "tier"],
        member_cols,
        "count",
        first_by=["heavy_users"],
    )
    products = {name: F.col(f"a.{name}") * F.col(f"b.{name}") for name in factor_cols}
    cosine_upper_bound = (F.col("light_dot") + F.col("heavy_bound")) / F.col("norms")
    return (
        explode_pairs(build_partner_lists(tiles))
        .filter(products["tail"] >= min_cosine - ROUNDING_TOLERANCE)
        .groupBy(F.col("a.item_id").alias("first"), F.col("b.item_id").alias("second"))
        .agg(
            F.sum(F.when(F.col("tier") == 0, products["score"]).otherwise(0.0)).alias(
                "light_dot"
            ),
            F.sqrt(F.max(products["heavy_sq"])).alias("heavy_bound"),
            F.sqrt(F.max(products["norm_sq"])).alias("norms"),
        )
        .filter(round9(cosine_upper_bound) >= min_cosine)
    )
