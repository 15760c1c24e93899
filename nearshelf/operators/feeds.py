"""Combine weighted suggestions supplied by external systems per user and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.operators.filters import is_usable
from nearshelf.operators.frames import union_all
from nearshelf.operators.ranking import normalize_by_max, to_nested, top_k_per_key
from nearshelf.operators.recommend import top_k_items


def filter_valid_suggestions(feeds: DataFrame) -> DataFrame:
    """Keep suggestions with non-null user and item ids and a finite ``weight``."""
    return feeds.filter(is_usable("weight"))


def merge_top_lists(feeds: DataFrame, count: int) -> DataFrame:
    """Return each user's top ``count`` suggestions by weight across feeds, as sorted ``entries``.

    Suggestions are not deduplicated. Merging each feed's top-k gives the same result as taking
    the top-k of all rows, so a single top-k per user is enough.
    """
    order = [F.desc("weight"), "item_id"]
    top_suggestions = top_k_per_key(
        filter_valid_suggestions(feeds), ["user_id"], order, count
    )
    return to_nested(top_suggestions, "user_id", "item_id", "weight")


def blend_recommendations(
    recommendations: DataFrame, feeds: DataFrame, count: int
) -> DataFrame:
    """Blend the model's bounded-length list with the feeds' lists into one ranking per user.

    Each list is normalized to a maximum weight of 1 so that no feed dominates through its scale. An
    item's ``score`` sums its normalized positive weights over the ``list_count`` lists it is in.
    """
    scaled_score = F.col("score") / F.max("score").over(Window.partitionBy("user_id"))
    model_weights = recommendations.filter(F.col("score") > 0).withColumn(
        "scaled_weight", scaled_score
    )
    feed_weights = (
        filter_valid_suggestions(feeds)
        .filter(F.col("weight") > 0)
        .groupBy("user_id", "feed", "item_id")
        .agg(F.max("weight").alias("weight"))
    )
    scores = (
        union_all([model_weights, normalize_by_max(feed_weights, ["user_id", "feed"])])
        .groupBy("user_id", "item_id")
        .agg(
            round9(F.sum("scaled_weight")).alias("score"),
            F.count("*").alias("list_count"),
        )
    )
    return top_k_items(scores, count, "list_count")
