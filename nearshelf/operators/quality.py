"""Data quality reports on the interaction log, for review before fitting a model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.time import is_late_arrival, utc_date
from nearshelf.operators.filters import (
    ACTIVE,
    has_ids,
    is_usable,
    popular_items,
    positive_interactions,
    usable_interactions,
    user_activity,
)
from nearshelf.operators.frames import union_all, pad_group_keys
from nearshelf.operators.joins import lookup_join
from nearshelf.params import ModelParams
from nearshelf.sources.scratch import materialize

OUTCOMES = ("unusable", "user_too_new", "user_too_active", "item_too_rare", "eligible")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000


def daily_quality(
    interactions: DataFrame,
    catalog: DataFrame,
    accounts: DataFrame,
    late_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count invalid, late, unmatched and duplicate rows per UTC arrival date.

    Usable rows with the same user, item, score and ``occurred_at`` are duplicates of one event.
    ``resent_rows`` counts every arrival but the first: a day's usable rows minus first arrivals.
    """
    events = interactions.withColumn("arrival_date", utc_date("arrived_at"))
    first_arrivals = (
        usable_interactions(events)
        .groupBy("user_id", "item_id", "score", "occurred_at")
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count("*").alias("first_arrivals"))
    )
    usable = is_usable()
    conditions = {
        "null_id_rows": ~has_ids(),
        "bad_score_rows": has_ids() & ~usable,
        "usable_rows": usable,
        "positive_rows": usable & (F.col("score") > 0),
        "late_rows": usable & is_late_arrival(late_after),
    }
    metrics = events.groupBy("arrival_date", "user_id", "item_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    unmatched_count = F.when(F.col("known").isNull(), F.col("usable_rows")).otherwise(0)
    for dimension, entity in ((catalog, "item"), (accounts, "user")):
        join_key = f"{entity}_id"
        metrics = lookup_join(
            metrics,
            dimension.select(join_key, F.lit(True).alias("known")),
            [join_key],
            "left",
        )
        metrics = metrics.withColumn(f"unknown_{entity}_rows", unmatched_count).drop(
            "known", join_key
        )
    sums = (F.sum(name).alias(name) for name in metrics.columns[1:])
    daily_counts = metrics.groupBy("arrival_date").agg(*sums)
    return (
        daily_counts.join(first_arrivals, "arrival_date", "left")
        .withColumn(
            "resent_rows", F.col("usable_rows") - F.zeroifnull("first_arrivals")
        )
        .drop("first_arrivals")
    )


def filter_funnel(interactions: DataFrame, params: ModelParams) -> DataFrame:
    """Count rows, users and items for each of ``OUTCOMES``, by the first filter a row fails."""
    excluded_users = user_activity(interactions, params).filter(
        F.col("status") != ACTIVE
    )
    eligible_items = popular_items(interactions, params.min_item_rows)
    outcome = (
        F.when(~F.col("usable"), "unusable")
        .when(F.col("status").isNotNull(), F.concat(F.lit("user_"), "status"))
        .when(F.col("row_count").isNull(), "item_too_rare")
        .otherwise("eligible")
    )
    counts = interactions.groupBy(
        "user_id", "item_id", is_usable().alias("usable")
    ).count()
    counts = lookup_join(
        lookup_join(counts, excluded_users, ["user_id"], "left"),
        eligible_items,
        ["item_id"],
        "left",
    )
    counts = counts.select(outcome.alias("outcome"), "user_id", "item_id", "count")
    return (
        pad_group_keys(counts, "outcome", OUTCOMES)
        .groupBy("outcome")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("item_id").alias("item_count"),
        )
    )


def top_users_by_pair_count(
    interactions: DataFrame, count: int, params: ModelParams
) -> DataFrame:
    """Return the top ``count`` active users by item pairs, with a ``running_share`` of all pairs."""
    item_count = F.col("item_count")
    pair_counts = materialize(
        usable_interactions(interactions)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("score") > 0).alias("positive_rows"),
            F.count_distinct("item_id").alias("item_count"),
        )
        .filter(
            F.col("positive_rows").between(params.min_user_prefs, params.max_user_prefs)
        )
        .filter(item_count > 1)
        .withColumn(
            "pair_count",
            F.call_function("div", item_count * (item_count - 1), F.lit(2)),
        )
    )
    order = [F.desc("pair_count"), "user_id"]
    rank_window = Window.orderBy(*order)
    pair_sum = F.sum(F.col("pair_count").cast("double"))
    return (
        pair_counts.orderBy(*order)
        .limit(count)
        .select(
            F.row_number().over(rank_window).alias("rank"),
            "*",
            (pair_sum.over(rank_window) / pair_counts.agg(pair_sum).scalar()).alias(
                "running_share"
            ),
        )
    )


def activity_quantiles(
    interactions: DataFrame,
    per_mille: Sequence[int] = (100, 250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Compute approximate quantiles of positive rows per user and usable rows per item."""
    measures = (
        ("user_positive_rows", positive_interactions(interactions), "user_id"),
        ("item_rows", usable_interactions(interactions), "item_id"),
    )
    counts = union_all(
        df.groupBy(key).count().select(F.lit(name).alias("measure"), "count")
        for name, df, key in measures
    )
    quantiles = F.percentile_approx(
        "count", [p / 1000 for p in per_mille], _QUANTILE_ACCURACY
    )
    return (
        counts.groupBy("measure")
        .agg(F.map_from_arrays(F.lit(list(per_mille)), quantiles).alias("quantiles"))
        .select("measure", F.explode("quantiles").alias("per_mille", "row_count"))
    )
