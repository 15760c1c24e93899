"""Build user profiles by truncating each user's positive ratings to the highest-scoring ones.

A user's positive rows, including duplicates, are ordered by score descending and then by item.
Items in the first ``profile_size`` rows are flagged ``kept`` and those in later rows
``abandoned``, so an item with several rows can have both flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import salt_bucket_count, salt_bucket_id

# Users with more rows than this are salted by item across several tasks.
ROWS_PER_LANE = 20_000


def _with_profile_flags(
    ratings: DataFrame, keys: Sequence[str], profile_size: int
) -> DataFrame:
    """Add ``kept`` and ``abandoned`` flags. Each key must hold all of its user's positive rows."""
    score_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("score"), "item_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_positive = F.col("score") > 0
    running_count = F.col("last_place")
    return ratings.withColumn(
        "last_place", F.sum("copies").over(score_window)
    ).withColumns(
        {
            "kept": is_positive & (running_count - F.col("copies") < profile_size),
            "abandoned": is_positive & (running_count > profile_size),
        }
    )


def user_profiles(ratings: DataFrame, profile_size: int) -> DataFrame:
    """Return ``positive_rows`` and the sorted ``kept_items`` and ``abandoned_items`` per user.

    ``abandoned_items`` is null if all of a user's positive rows fit in the profile. Both arrays
    are bounded by the limit on an active user's positive rows.
    """
    flagged = _with_profile_flags(
        ratings.filter(F.col("score") > 0), ["user_id"], profile_size
    )
    kept_items, abandoned_items = (
        F.sort_array(F.collect_set(F.when(F.col(flag), F.col("item_id"))))
        for flag in ("kept", "abandoned")
    )
    return flagged.groupBy("user_id").agg(
        F.sum("copies").alias("positive_rows"),
        kept_items.alias("kept_items"),
        F.when(F.bool_or("abandoned"), abandoned_items).alias("abandoned_items"),
    )


def profile_items(ratings: DataFrame, profile_size: int) -> DataFrame:
    """Return ``kept``, ``abandoned`` and the ``total`` of distinct scores per user and rated item.

    A user's zero and negative rows are unbounded, so skewed users are salted by item. The bounded
    positive rows are replicated to every salt bucket, so each bucket can rank its own items.
    """
    num_buckets = salt_bucket_count("user_size", ROWS_PER_LANE)
    item_bucket = salt_bucket_id(num_buckets, "item_id")
    target_buckets = F.when(
        F.col("score") > 0, F.sequence(F.lit(0), num_buckets - 1)
    ).otherwise(F.array(item_bucket))
    keys = ["user_id", "lane"]
    return (
        _with_profile_flags(
            ratings.withColumn("lane", F.explode(target_buckets)), keys, profile_size
        )
        .filter(F.col("lane") == item_bucket)
        .groupBy(*keys, "item_id")
        .agg(
            F.sum("score").alias("total"),
            F.bool_or("kept").alias("kept"),
            F.bool_or("abandoned").alias("abandoned"),
        )
        .drop("lane")
    )
