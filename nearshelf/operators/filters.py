"""Filters that select the rows, users and items used to fit the model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from nearshelf.functions.numeric import is_finite, normalize_negative_zero
from nearshelf.operators.joins import lookup_join, spread
from nearshelf.params import DEFAULT_PARAMS, ModelParams

TOO_NEW = "too_new"
ACTIVE = "active"
TOO_ACTIVE = "too_active"

# Maximum number of copies of a row that one task generates at a time.
COPIES_PER_RUN = 10_000

_MERGED_COPIES_COLUMN = "merged_copies"
_REQUIRED_TYPES = {
    "user_id": (IntegralType, "an integer"),
    "item_id": (IntegralType, "an integer"),
    "score": (NumericType, "a number"),
}


def check_interactions(interactions: DataFrame) -> None:
    """Raise ``TypeError`` unless the ids are integers and ``score`` is numeric."""
    actual_types = {field.name: field.dataType for field in interactions.schema}
    for name, (expected_type, description) in _REQUIRED_TYPES.items():
        if name not in actual_types:
            raise TypeError(
                f"Interactions need a column {name}; found {sorted(actual_types)}"
            )
        if not isinstance(actual_types[name], expected_type):
            raise TypeError(
                f"{name} must be {description}, not {actual_types[name].simpleString()}"
            )


def as_interactions(df: DataFrame, user: str, item: str, score: str) -> DataFrame:
    """Select three columns as ``user_id``, ``item_id`` and ``score``, and validate their types."""
    interactions = df.select(user, item, score).toDF(*_REQUIRED_TYPES)
    check_interactions(interactions)
    return interactions


def has_ids() -> Column:
    """Return true where both ``user_id`` and ``item_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_usable(value: str = "score") -> Column:
    """Return true where both ids are non-null and ``value`` is finite. The result is never null."""
    return has_ids() & F.col(value).isNotNull() & is_finite(value)


def usable_interactions(interactions: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite score, including duplicates."""
    check_interactions(interactions)
    return interactions.filter(is_usable())


def positive_interactions(interactions: DataFrame) -> DataFrame:
    """Keep usable rows with a positive score."""
    return usable_interactions(interactions).filter(F.col("score") > 0)


def distinct_positive_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with a positive interaction."""
    return positive_interactions(interactions).select("user_id", "item_id").distinct()


def get_first_likes(interactions: DataFrame) -> DataFrame:
    """Return the earliest non-null positive interaction time per user and item, as ``liked_at``."""
    return (
        positive_interactions(interactions)
        .filter(F.col("occurred_at").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.min("occurred_at").alias("liked_at"))
    )


def split_by_time(
    interactions: DataFrame, cutoff: datetime, time_col: str = "occurred_at"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it, dropping null timestamps."""
    return interactions.filter(F.col(time_col) < cutoff), interactions.filter(
        F.col(time_col) >= cutoff
    )


def get_max_scores(df: DataFrame) -> DataFrame:
    """Return the maximum score per user and item."""
    return df.groupBy("user_id", "item_id").agg(F.max("score").alias("score"))


def user_activity(
    interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count ``usable_rows`` and ``positive_rows`` per user; derive ``status`` from the latter."""
    positive_rows = F.col("positive_rows")
    status = (
        F.when(positive_rows < params.min_user_prefs, TOO_NEW)
        .when(positive_rows > params.max_user_prefs, TOO_ACTIVE)
        .otherwise(ACTIVE)
    )
    return (
        usable_interactions(interactions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("usable_rows"),
            F.count_if(F.col("score") > 0).alias("positive_rows"),
        )
        .withColumn("status", status)
    )


def active_users(
    interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the users whose positive row count is within the configured limits."""
    activity = user_activity(interactions, params)
    return activity.filter(F.col("status") == ACTIVE).select("user_id")


def popular_items(
    interactions: DataFrame, min_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the items with at least ``min_rows`` usable rows, regardless of user or score."""
    return (
        usable_interactions(interactions)
        .groupBy(*by, "item_id")
        .agg(_row_count(interactions).alias("row_count"))
        .filter(F.col("row_count") >= min_rows)
    )


def filter_rare_items(
    df: DataFrame, interactions: DataFrame, min_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Filter ``df``, a subset of ``interactions``, to items with ``min_rows`` or more rows there."""
    if min_rows == 1:
        return df
    return lookup_join(
        df, popular_items(interactions, min_rows, by), ["item_id", *by], "semi"
    )


def eligible_interactions(
    interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return active users' usable rows, of any score, for items that meet ``min_item_rows``.

    The user and item thresholds are evaluated once, independently, against all usable rows.
    """
    users = active_users(interactions, params)
    grouped = usable_interactions(interactions).groupBy(*interactions.columns)
    active_rows = lookup_join(
        grouped.agg(F.count("*").alias("_copies")), users, ["user_id"], "semi"
    )
    return _replicate_rows(
        filter_rare_items(active_rows, interactions, params.min_item_rows), "_copies"
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, chunking and repartitioning large counts first."""
    exceeds_limit = F.col(count_col) > COPIES_PER_RUN
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_RUN))
    chunks = df.filter(exceeds_limit).withColumn("_start", F.explode(chunk_starts))
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_RUN))
    chunks = (
        spread(chunks, *chunks.columns).withColumn(count_col, chunk_size).drop("_start")
    )
    copy_index = F.explode(F.sequence(F.lit(1), count_col))
    return (
        df.filter(~exceeds_limit)
        .union(chunks)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )


def merge_duplicate_ratings(
    interactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate usable rows by ``user_id``, ``item_id`` and ``score``, counting the ``copies``.

    Duplicates are combined map-side, before the shuffle, so call this ahead of any join. The model
    can be fitted on the result in place of the original rows.
    """
    return (
        usable_interactions(interactions)
        .groupBy(
            "user_id", *by, "item_id", F.col("score").cast("double").alias("score")
        )
        .agg(
            _row_count(interactions).alias(
                "copies", metadata={_MERGED_COPIES_COLUMN: True}
            )
        )
    )


def to_unmerged_ratings(interactions: DataFrame) -> DataFrame:
    """Project usable rows to the ``merge_duplicate_ratings`` schema for a later step to merge."""
    copies = F.col("copies") if _is_merged(interactions) else F.lit(1)
    return usable_interactions(interactions).select(
        "user_id",
        "item_id",
        normalize_negative_zero(F.col("score").cast("double")).alias("score"),
        copies.cast("bigint").alias("copies", metadata={_MERGED_COPIES_COLUMN: True}),
    )


def _row_count(df: DataFrame) -> Column:
    """Count rows, or sum ``copies`` if that column came from ``merge_duplicate_ratings``."""
    return F.sum("copies") if _is_merged(df) else F.count("*")


def _is_merged(df: DataFrame) -> bool:
    return (
        "copies" in df.columns and _MERGED_COPIES_COLUMN in df.schema["copies"].metadata
    )


def active_ratings(
    interactions: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return active users' usable rows in the deduplicated format shared by the model's steps.

    These *ratings* have one row per distinct ``user_id``, ``item_id`` and ``score``.
    ``copies`` is the row's occurrence count and ``user_size`` is the user's rating count, which
    later steps use to split large users. Duplicates are combined map-side and the per-user counts
    reuse the same shuffle, so the interaction log is scanned only once.
    """
    user_keys = ["user_id", *by]
    score = F.col("score")
    ratings = merge_duplicate_ratings(interactions, by)
    positive_rows = F.sum(F.when(score > 0, F.col("copies")))
    is_active = positive_rows.between(params.min_user_prefs, params.max_user_prefs)
    users = ratings.groupBy(*user_keys).agg(
        F.count("*").alias("user_size"), is_active.alias("is_active")
    )
    return lookup_join(ratings, users.filter("is_active").drop("is_active"), user_keys)


def active_positive_pairs(
    interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return ``distinct_positive_pairs`` for active users only."""
    users = active_users(interactions, params)
    return lookup_join(
        distinct_positive_pairs(interactions), users, ["user_id"], "semi"
    )
