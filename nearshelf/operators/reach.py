"""Estimate distinct users per item and month with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.time import utc_month
from nearshelf.operators.filters import usable_interactions

# A sketch keeps at most 2**13 hashes (64 KB). It is exact up to that size, with ~1% error above.
_SKETCH_BITS = 13


def build_monthly_sketches(interactions: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a theta sketch of ``users`` per item and UTC month.

    A theta sketch depends only on the set of users, so duplicates and row order do not affect
    the estimates.
    """
    return (
        usable_interactions(interactions)
        .filter(F.col("occurred_at").isNotNull())
        .groupBy("item_id", utc_month("occurred_at").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate ``month_users`` and ``users_to_date`` from ``build_monthly_sketches`` output."""
    cumulative_window = Window.partitionBy("item_id").orderBy("month_start")
    cumulative_sketch = F.theta_union_agg("users", _SKETCH_BITS).over(cumulative_window)
    return sketches.select(
        "item_id",
        "month_start",
        "row_count",
        F.theta_sketch_estimate("users").alias("month_users"),
        F.theta_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )
