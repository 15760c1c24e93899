"""Reduce an interaction log or a change feed to one preference per user and item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import is_finite, round9
from nearshelf.operators.filters import get_max_scores, has_ids, usable_interactions
from nearshelf.operators.ranking import top_k_per_key


def _latest_event() -> Column:
    """Aggregate to the latest event. Null timestamps are oldest; ties go to the higher score."""
    return F.max(F.struct("occurred_at", "score"))


def latest_scores(interactions: DataFrame) -> DataFrame:
    """Return the ``occurred_at`` and ``score`` of the latest usable row per user and item."""
    return (
        usable_interactions(interactions)
        .groupBy("user_id", "item_id")
        .agg(_latest_event().alias("latest"))
        .select("user_id", "item_id", "latest.*")
    )


def aggregate_interactions(interactions: DataFrame) -> DataFrame:
    """Compute ``event_count``, ``score_sum``, ``score_max`` and ``latest_score`` per user and item.

    Each pair's events are deduplicated on score and ``occurred_at``, so resent rows have no effect.
    """
    return (
        usable_interactions(interactions)
        .select("user_id", "item_id", "score", "occurred_at")
        .distinct()
        .groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("event_count"),
            round9(F.sum("score")).alias("score_sum"),
            F.max("score").alias("score_max"),
            _latest_event()["score"].alias("latest_score"),
        )
    )


def is_valid_change() -> Column:
    """True for a 'delete' or finite-score 'upsert' with both ids and a timestamp; never null."""
    op = F.col("op")
    is_valid_op = (op == "delete") | ((op == "upsert") & is_finite("score"))
    return F.coalesce(
        has_ids() & F.col("changed_at").isNotNull() & is_valid_op, F.lit(False)
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per user and item, by timestamp and then id, with nulls last.

    Rows from the interaction log have no id, so their timestamp ties go to the highest score.
    """
    order = [F.desc_nulls_last(name) for name in ("changed_at", "change_id", "score")]
    return top_k_per_key(changes, ["user_id", "item_id"], order, 1).drop("rank")


def interactions_to_upserts(
    interactions: DataFrame, latest_only: bool = True
) -> DataFrame:
    """Convert the latest interaction per user and item to an upsert.

    The upserts have a null ``change_id``, so they lose timestamp ties. If ``latest_only`` is false,
    all usable rows are converted, which saves a shuffle ahead of ``winning_changes``.
    """
    events = (
        latest_scores(interactions)
        if latest_only
        else usable_interactions(interactions)
    )
    return events.select(
        F.lit(None).cast("bigint").alias("change_id"),
        "user_id",
        "item_id",
        F.lit("upsert").alias("op"),
        "score",
        F.col("occurred_at").alias("changed_at"),
    )


def current_scores(changes: DataFrame) -> DataFrame:
    """Return ``score`` and ``change_id`` for user-item pairs whose latest change is an upsert."""
    latest_upserts = winning_changes(changes).filter(F.col("op") == "upsert")
    return latest_upserts.select("user_id", "item_id", "score", "change_id")


def sample_items_per_user(
    interactions: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``count`` items per user, with the max score and ``item_count``.

    Sampling uses a hash of seed, user and item, so row order and duplicates do not affect it.
    """
    items = get_max_scores(usable_interactions(interactions))
    sample_key = F.xxhash64(F.lit(seed), "user_id", "item_id")
    sampled = top_k_per_key(items, ["user_id"], [sample_key, "item_id"], count).drop(
        "rank"
    )
    item_counts = items.groupBy("user_id").agg(F.count("score").alias("item_count"))
    return sampled.join(item_counts, "user_id")
