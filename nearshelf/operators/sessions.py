"""Time-based item relationships: session co-occurrence and next-item transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.time import to_microseconds, time_bucket
from nearshelf.operators.filters import (
    active_users,
    get_first_likes,
    usable_interactions,
)
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.operators.similarity import similar_pairs, top_cosines
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize


def with_sessions(interactions: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize timestamped rows, adding a per-user ``session_no``.

    Inactivity longer than ``gap`` starts a new session, so a session boundary cannot fall within
    a time bucket of that width. Rows are pre-aggregated into such buckets, which bounds the
    per-user sort by the time range rather than by the user's event count.
    """
    events = interactions.filter(F.col("occurred_at").isNotNull())
    events = events.withColumn("slot", time_bucket("occurred_at", gap))
    event_micros = F.unix_micros("occurred_at")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = F.col("first") - F.lag("last").over(user_window)
    slot_sessions = (
        events.groupBy("user_id", "slot")
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .withColumn(
            "starts", F.coalesce(idle_micros > to_microseconds(gap), F.lit(True))
        )
        .select(
            "user_id",
            "slot",
            F.count_if("starts").over(user_window).alias("session_no"),
        )
    )
    return lookup_join(events, slot_sessions, ["user_id", "slot"]).drop("slot")


def session_neighbours(
    interactions: DataFrame, gap: timedelta, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute item neighbours and their ``shared_sessions``, treating each session as a user.

    The per-user row limits apply to a session's distinct items, each of which gets a score of 1.
    """
    session_key = F.struct("user_id", "session_no").alias("user_id")
    events = usable_interactions(interactions).select(
        "user_id", "item_id", "occurred_at"
    )
    session_items = with_sessions(events.distinct(), gap).select(session_key, "item_id")
    session_items = materialize(session_items.distinct())
    eligible_sessions = (
        session_items.groupBy("user_id")
        .agg(F.count("*").alias("user_size"))
        .filter(
            F.col("user_size").between(params.min_user_prefs, params.max_user_prefs)
        )
    )
    unit_rating = {"score": F.lit(1.0), "copies": F.lit(1)}
    ratings = lookup_join(session_items, eligible_sessions, ["user_id"]).withColumns(
        unit_rating
    )
    pairs = similar_pairs(materialize(ratings), params.min_cosine)
    return top_cosines(pairs, params.max_neighbours).select(
        "item_id",
        "rank",
        "similar_item_id",
        F.col("dot").cast("bigint").alias("shared_sessions"),
        "cosine",
    )


def next_items(
    interactions: DataFrame, count: int, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return, for each item, the ``count`` items that active users most often liked next.

    Unlike cosine similarity, this is directional. Each user's items are ordered by first like
    time, with ties broken by id. ``share`` is ``user_count`` divided by the number of users with
    any transition from the item. Active users' likes are bounded, so a per-user window is safe.
    """
    users = active_users(interactions, params)
    next_item = F.lead("item_id").over(
        Window.partitionBy("user_id").orderBy("liked_at", "item_id")
    )
    transitions = materialize(
        lookup_join(get_first_likes(interactions), users, ["user_id"], "semi")
        .select("item_id", next_item.alias("next_item_id"))
        .dropna()
        .groupBy("item_id", "next_item_id")
        .agg(F.count("*").alias("user_count"))
    )
    totals = transitions.groupBy("item_id").agg(F.sum("user_count").alias("total"))
    share = (F.col("user_count") / F.col("total")).alias("share")
    return (
        top_k_per_key(
            transitions, ["item_id"], [F.desc("user_count"), "next_item_id"], count
        )
        .join(totals, "item_id")
        .select("item_id", "rank", "next_item_id", "user_count", share)
    )
