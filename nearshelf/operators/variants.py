"""Similarity variants: user-based, per-market, time-decayed, mean-centred and tag-based."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9, salt_bucket_count, salt_bucket_id
from nearshelf.functions.text import clean_label
from nearshelf.functions.time import age_in
from nearshelf.operators.cooccurrence import count_likes_per_item
from nearshelf.operators.filters import (
    as_interactions,
    get_max_scores,
    merge_duplicate_ratings,
    positive_interactions,
)
from nearshelf.operators.frames import union_all
from nearshelf.operators.joins import (
    broadcast_if_small,
    lookup_join,
    lookup_pair_items,
    spread,
)
from nearshelf.operators.preferences import latest_scores
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.operators.recommend import top_k_items
from nearshelf.operators.similarity import item_similarities, similar_pairs, top_cosines
from nearshelf.operators.weighted_lists import weighted_lists_from_arrays, sum_lists
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize, materialize_table

UNKNOWN_MARKET = "unknown"

# Target number of a user's likes to pack into one row.
LIKES_PER_CHUNK = 5_000

# Mean-centred vectors with a squared norm below this are treated as floating-point noise.
_MIN_CENTRED_NORM = 1e-9


def similar_users(
    interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute user neighbours by running ``item_similarities`` with users and items swapped.

    The user limits in ``params`` therefore apply to items, and vice versa.
    """
    swapped = as_interactions(
        interactions, user="item_id", item="user_id", score="score"
    )
    return item_similarities(swapped, params).withColumnsRenamed(
        {"item_id": "user_id", "similar_item_id": "similar_user_id"}
    )


def user_based_recommendations(
    interactions: DataFrame, user_neighbours: DataFrame, count: int
) -> DataFrame:
    """Recommend neighbours' liked items by similarity-weighted score, excluding the user's own.

    Likes are shuffled in packed chunks of bounded size. For most users, a single task aggregates
    and ranks all chunks. Users with a very active neighbour are partitioned by chunk to avoid skew.
    """
    likes = materialize_table(get_max_scores(positive_interactions(interactions)))
    like_counts = likes.groupBy("user_id").agg(F.count("*").alias("like_count"))
    like_counts = materialize(
        like_counts.withColumn(
            "chunks", salt_bucket_count("like_count", LIKES_PER_CHUNK)
        )
    )
    # Few users need more than one chunk, so restrict the lookup table to them.
    heavy_users = broadcast_if_small(
        like_counts.filter(F.col("chunks") > 1).drop("like_count")
    )
    source_renames = {"user_id": "similar_user_id"}
    num_chunks = F.coalesce("chunks", F.lit(1))
    chunked_likes = lookup_join(likes, heavy_users, ["user_id"], "left")
    chunked_likes = chunked_likes.withColumn(
        "chunk", salt_bucket_id(num_chunks, "item_id")
    )
    packed_likes = materialize_table(
        chunked_likes.groupBy("user_id", "chunk")
        .agg(F.collect_list(F.struct("item_id", "score")).alias("likes"))
        .withColumnsRenamed(source_renames)
    )
    links = materialize_table(
        user_neighbours.select("user_id", "similar_user_id", "similarity")
    )
    # Add self-links with a null similarity to exclude items the user already likes.
    self_links = links.select("user_id", F.col("user_id").alias("similar_user_id"))
    all_links = union_all([links, materialize_table(self_links.distinct())])
    all_links = lookup_join(
        all_links,
        heavy_users.withColumnsRenamed(source_renames),
        ["similar_user_id"],
        "left",
    )
    skewed_users = materialize(
        all_links.filter(F.col("chunks") > 1).select("user_id").distinct()
    )
    has_skew = not skewed_users.isEmpty()
    skewed_users = broadcast_if_small(skewed_users.toDF("large_id"))
    is_skewed = F.col("user_id").eqNullSafe(F.col("large_id"))

    regular_links = (
        all_links.join(skewed_users, is_skewed, "anti") if has_skew else all_links
    )
    link_counts = regular_links.groupBy(
        F.col("similar_user_id").alias("user_id")
    ).count()
    total_entries = link_counts.join(like_counts, "user_id").agg(
        F.sum(F.col("count") * F.col("like_count"))
    )
    weighted_likes = lookup_join(
        regular_links, packed_likes, ["similar_user_id"]
    ).select(
        "user_id",
        F.col("similarity").cast("double").alias("factor"),
        F.col("likes.item_id").alias("item_id"),
        F.col("likes.score").cast("array<double>").alias("weight"),
        F.col("similarity").isNull().alias("blocked"),
    )
    recommendations = sum_lists(
        weighted_lists_from_arrays(weighted_likes, total_entries.first()[0] or 0), count
    )
    if not has_skew:
        return recommendations

    skewed_links = all_links.join(skewed_users, is_skewed, "semi")
    skewed_links = skewed_links.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    score = round9(F.sum(F.col("similarity") * F.col("score")))
    scores = (
        spread(
            lookup_join(skewed_links, packed_likes, ["similar_user_id", "chunk"]),
            "user_id",
            "chunk",
        )
        .select("user_id", "similarity", F.inline("likes"))
        .groupBy("user_id", "item_id")
        .agg(
            score.alias("score"), F.bool_or(F.col("similarity").isNull()).alias("known")
        )
    )
    return recommendations.union(top_k_items(scores.filter(~F.col("known")), count))


def market_neighbours(
    interactions: DataFrame, accounts: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute item neighbours per normalized ``market``; missing markets default to 'unknown'."""
    markets = accounts.select("user_id", clean_label("market").alias("market"))
    with_market = lookup_join(
        merge_duplicate_ratings(interactions), markets, ["user_id"], "left"
    )
    market_ratings = materialize_table(with_market.fillna({"market": UNKNOWN_MARKET}))
    return item_similarities(market_ratings, params, by=["market"])


def decayed_scores(
    interactions: DataFrame, as_of: datetime, half_life: timedelta
) -> DataFrame:
    """Return the latest score per user and item before ``as_of``, halved every ``half_life``."""
    decayed_score = F.col("score") * F.pow(F.lit(0.5), age_in(half_life, as_of))
    latest = latest_scores(interactions.filter(F.col("occurred_at") < as_of))
    return latest.select("user_id", "item_id", decayed_score.alias("score"))


def centred_cosines(
    ratings: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute item neighbours by adjusted cosine similarity over positive scores.

    Each user's mean score for an item is centred on their mean across all items to remove user
    rating bias. Active users' positive rows are bounded, so a per-user window is safe.
    """
    rating = F.col("rating")
    centred_ratings = (
        ratings.filter(F.col("score") > 0)
        .repartition("user_id")
        .groupBy("user_id", "user_size", "item_id")
        .agg(
            (F.sum(F.col("score") * F.col("copies")) / F.sum("copies")).alias("rating")
        )
        .withColumn("score", rating - F.avg(rating).over(Window.partitionBy("user_id")))
        .withColumn("copies", F.lit(1))
    )
    pairs = similar_pairs(
        materialize(centred_ratings),
        params.min_cosine,
        item_filter=lambda norms: norms.filter(F.col("norm_sq") >= _MIN_CENTRED_NORM),
    )
    return top_cosines(pairs, params.max_neighbours).select(
        "item_id", "rank", "similar_item_id", "cosine"
    )


def association_measures(ratings: DataFrame, min_shared_users: int) -> DataFrame:
    """Compute confidence, lift and Jaccard similarity for co-liked item pairs with lift above 1."""

    def multiply_exact(left: Column, right: Column) -> Column:
        return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")

    total_users = F.lit(ratings.select("user_id").distinct().count())
    count_ab = F.col("shared_users")
    count_a = F.col("fans_a")
    count_b = F.col("fans_b")
    observed = multiply_exact(count_ab, total_users)
    expected = multiply_exact(count_a, count_b)
    likes = (
        ratings.filter(F.col("score") > 0)
        .select("user_id", "item_id", "user_size")
        .distinct()
    )
    # With every like scored as 1, the dot product equals the number of shared users.
    frequent_pairs = similar_pairs(
        materialize_table(likes.withColumns({"score": F.lit(1.0), "copies": F.lit(1)})),
        min_cosine=0.0,
        item_filter=lambda norms: norms.filter(F.col("row_count") >= min_shared_users),
        min_dot=min_shared_users,
    ).withColumn("shared_users", F.col("dot").cast("bigint"))
    return (
        lookup_pair_items(frequent_pairs, count_likes_per_item(ratings))
        .filter(observed > expected)
        .select(
            "item_a",
            "item_b",
            "shared_users",
            (count_ab / count_a).alias("confidence_ab"),
            (count_ab / count_b).alias("confidence_ba"),
            (observed.cast("double") / expected.cast("double")).alias("lift"),
            (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        )
    )


def tag_neighbours(
    catalog: DataFrame, warm_items: DataFrame, count: int, max_items_per_tag: int
) -> DataFrame:
    """Return the top ``count`` warm items by tag cosine for each cold-start item.

    Cold-start items are catalog items not in ``warm_items``. Tags on more than
    ``max_items_per_tag`` items carry little signal and are dropped entirely, which also bounds
    the join fan-out per tag.
    """
    cleaned_tags = F.array_distinct(
        F.array_compact(F.transform("tag_list", clean_label))
    )
    tags = catalog.select("item_id", F.explode(cleaned_tags).alias("tag"))
    frequent_tags = (
        tags.groupBy("tag").count().filter(F.col("count") > max_items_per_tag)
    )
    item_tags = materialize(
        lookup_join(tags, frequent_tags, ["tag"], "anti")
        .withColumn("tag_count", F.count("*").over(Window.partitionBy("item_id")))
        .join(
            warm_items.select("item_id", F.lit(True).alias("established")),
            "item_id",
            "left",
        )
    )
    candidates = item_tags.filter("established").select(
        "tag",
        F.col("item_id").alias("similar_item_id"),
        F.col("tag_count").alias("other_count"),
    )
    norm_product = F.sqrt(F.col("tag_count") * F.col("other_count"))
    pairs = (
        spread(item_tags.filter(F.col("established").isNull()), "tag")
        .join(candidates, "tag")
        .groupBy("item_id", "similar_item_id", "tag_count", "other_count")
        .agg(F.count("*").alias("shared_tags"))
        .withColumn("cosine", F.col("shared_tags") / norm_product)
    )
    top_pairs = top_k_per_key(
        pairs, ["item_id"], [round9("cosine").desc(), "similar_item_id"], count
    )
    return top_pairs.select(
        "item_id", "rank", "similar_item_id", "shared_tags", "cosine"
    )
