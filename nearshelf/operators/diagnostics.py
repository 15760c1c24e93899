"""Diagnostics for a fitted model: size, coverage and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.operators.cooccurrence import build_cooccurrence_pairs
from nearshelf.operators.frames import pad_group_keys
from nearshelf.operators.joins import broadcast_if_small, lookup_join
from nearshelf.operators.ranking import collect_in_rank_order
from nearshelf.operators.similarity import similar_pairs, symmetrize_pairs
from nearshelf.sources.scratch import materialize


def profile_thresholds(
    ratings: DataFrame, percents: Sequence[int], max_neighbours: int
) -> DataFrame:
    """Report the model size at each minimum cosine, given in percent, from a single fit."""
    pairs = similar_pairs(ratings, min(percents) / 100).withColumn(
        "cosine", round9("cosine")
    )
    counts_by_threshold = F.array(
        *(F.count_if(F.col("cosine") >= percent / 100) for percent in percents)
    )
    degrees = (
        symmetrize_pairs(pairs)
        .groupBy("item_id")
        .agg(
            F.map_from_arrays(F.lit(list(percents)), counts_by_threshold).alias(
                "degrees"
            )
        )
        .select(F.explode("degrees").alias("threshold_percent", "degree"))
    )
    degree = F.zeroifnull("degree")
    return (
        pad_group_keys(degrees, "threshold_percent", percents)
        .groupBy("threshold_percent")
        .agg(
            F.call_function("div", F.sum(degree), F.lit(2)).alias("pair_count"),
            F.count_if(degree > 0).alias("item_count"),
            F.count_if(degree > max_neighbours).alias("capped_items"),
            F.sum(F.least(degree, F.lit(max_neighbours))).alias("neighbour_rows"),
        )
    )


def compute_category_coverage(
    recommendations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the number of recommended items and the Gini index of exposure per category.

    The index is computed from an exposure histogram to avoid sorting a large category in a
    single task: exposures that sum to T have fewer than sqrt(2T) + 1 distinct values.
    """
    exposures = recommendations.groupBy("item_id").count()
    histogram = (
        catalog.join(exposures, "item_id", "left")
        .groupBy(
            F.coalesce("category", F.lit("unknown")).alias("category"),
            F.zeroifnull("count").alias("exposure"),
        )
        .agg(F.count("*").alias("items"))
    )
    category_window = Window.partitionBy("category")
    items = F.col("items")
    exposure = F.col("exposure")
    cumulative_items = F.sum(items).over(category_window.orderBy("exposure"))
    less_exposed = cumulative_items - items
    more_exposed = F.sum(items).over(category_window) - cumulative_items
    item_count = F.sum(items)
    exposure_sum = F.sum(items * exposure)
    gini_numerator = F.sum(F.col("lead") * items * exposure)
    return (
        histogram.withColumn("lead", (less_exposed - more_exposed).cast("double"))
        .groupBy("category")
        .agg(
            item_count.alias("item_count"),
            F.sum(F.when(exposure > 0, items).otherwise(0)).alias("recommended_items"),
            exposure_sum.alias("exposure_sum"),
            F.try_divide(
                gini_numerator, item_count.cast("double") * exposure_sum
            ).alias("gini"),
        )
    )


def compute_neighbour_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Measure the overlap between each item's neighbours in the ``old`` and ``new`` tables."""
    old_lists, new_lists = (
        table.groupBy("item_id").agg(
            collect_in_rank_order("similar_item_id").alias(name)
        )
        for name, table in (("old", old), ("new", new))
    )
    old_ids, new_ids = (F.coalesce(name, F.array()) for name in ("old", "new"))
    shared_count = F.size(F.array_intersect(old_ids, new_ids))
    return old_lists.join(new_lists, "item_id", "full").select(
        "item_id",
        F.size(old_ids).alias("old_count"),
        F.size(new_ids).alias("new_count"),
        shared_count.alias("shared_count"),
        (shared_count / F.size(F.array_union(old_ids, new_ids))).alias("jaccard"),
        F.get(old_ids, 0).eqNullSafe(F.get(new_ids, 0)).alias("same_best"),
    )


def add_link_support(ratings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add support metrics to each link in a materialized neighbour table.

    ``supporting_users`` counts users who contribute positively to the pair's dot product, and
    ``top_user_share`` is the largest such contribution as a fraction of their sum. A share near 1
    indicates a link created by a single account, through an outlier score or manipulation.
    """
    pair_keys = ["item_a", "item_b"]
    endpoint_cols = ("item_id", "similar_item_id")
    links = neighbours.withColumns(
        {"item_a": F.least(*endpoint_cols), "item_b": F.greatest(*endpoint_cols)}
    )
    # Include items that appear as a neighbour but have no neighbours of their own.
    edges = neighbours.select(*endpoint_cols).union(
        neighbours.select("similar_item_id", F.lit(None))
    )
    adjacency_lists = edges.groupBy("item_id").agg(
        F.collect_list("similar_item_id").alias("listed")
    )
    adjacency_lists = broadcast_if_small(materialize(adjacency_lists), F.size("listed"))
    contribution = F.col("product_sum")
    support = (
        build_cooccurrence_pairs(
            lookup_join(
                ratings.filter(F.col("score") != 0), adjacency_lists, ["item_id"]
            ),
            "listed",
        )
        .filter(contribution > 0)
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("users"),
            (F.max(contribution) / F.sum(contribution)).alias("top_user_share"),
        )
    )
    return links.join(support, pair_keys, "left").select(
        *neighbours.columns,
        F.zeroifnull("users").alias("supporting_users"),
        "top_user_share",
    )
