"""Item-item cosine similarity and top-k neighbour lists.

Norms and dot products treat duplicate rows differently. Every row adds its squared score to its
item's squared norm, while each *distinct* product of two items' scores is added to their dot
product only once per user.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import ROUNDING_TOLERANCE, round9
from nearshelf.operators.best_links import build_top_link_lists
from nearshelf.operators.cooccurrence import split_by_score_count
from nearshelf.operators.filters import filter_rare_items
from nearshelf.operators.floors import NormLowerBoundFn, build_norm_lower_bound_fn
from nearshelf.operators.joins import is_broadcastable, lookup_join, lookup_pair_items
from nearshelf.operators.ranking import (
    from_nested,
    to_nested,
    top_k_per_key,
    with_offsets,
)
from nearshelf.operators.ratings import materialize_ratings
from nearshelf.operators.stripes import (
    ITEM_INDEX_COLUMN,
    get_partner_column,
    salt_count,
    compute_striped_dot_products,
)
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.session import run_concurrently
from nearshelf.sources.scratch import materialize

# At this threshold an item's neighbours tend to be similar to each other, so no single item
# accounts for most of the pairs.
_SELECTIVE_COSINE = 0.3


def item_norms(
    ratings: DataFrame, by: Sequence[str] = (), **extra_sums: Column
) -> DataFrame:
    """Aggregate ``row_count``, ``norm_sq`` (sum of squared scores) and ``extra_sums`` per item."""
    score = F.col("score")
    return ratings.groupBy("item_id", *by).agg(
        F.sum("copies").alias("row_count"),
        F.sum(score * score * F.col("copies")).alias("norm_sq"),
        *(F.sum(value).alias(name) for name, value in extra_sums.items()),
    )


def cosine_similarity(dot_products: DataFrame, norms: DataFrame) -> DataFrame:
    """Add ``cosine`` to item pairs with a ``dot`` column, dropping pairs with a zero norm."""
    norms = norms.filter(F.col("norm_sq") > 0).select("item_id", "norm_sq")
    return lookup_pair_items(dot_products, norms).select(
        *dot_products.columns, _cosine("norm_sq_a", "norm_sq_b")
    )


def threshold_pairs(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return the pairs whose cosine, rounded to 9 decimals, is at least ``min_cosine``."""
    return pairs.filter(round9("cosine") >= min_cosine)


def similar_pairs(
    ratings: DataFrame,
    min_cosine: float,
    by: Sequence[str] = (),
    item_filter: Callable[[DataFrame], DataFrame] | None = None,
    min_dot: float = -math.inf,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that meet ``min_cosine``, with ``dot`` and ``cosine``.

    Equivalent to thresholding the cosines derived from ``compute_item_dot_products``, but prunes
    nearly all pairs in the task that aggregates them. A pair is pruned if its dot product is below
    ``min_dot``, or below ``min_cosine`` times the smaller norm times a lower bound on the larger.

    ``ratings`` is read several times and should be materialized. ``item_filter`` restricts the
    output of ``item_norms`` to eligible items, which is cheaper than filtering their ratings.
    """
    if min_cosine > 0:
        # Zero scores affect neither norms nor dot products, and a zero dot product cannot pass.
        ratings = ratings.filter(F.col("score") != 0)

    def compute_item_stats() -> tuple[DataFrame, NormLowerBoundFn, int, float, bool]:
        norms = item_norms(ratings, by, products=F.col("user_size") / 2, rated=F.lit(1))
        norms = norms.filter(F.col("norm_sq") > 0)
        norms = materialize(item_filter(norms) if item_filter else norms)
        item_count, *stats = norms.agg(
            F.count("*"),
            F.sum("rated"),
            F.sum("products"),
            salt_count(F.max("row_count")) > 1,
        ).first()
        norms = norms.drop("products", "rated")
        if is_broadcastable(norms):
            return (
                F.broadcast(norms),
                build_norm_lower_bound_fn(norms, item_count),
                *stats,
            )
        # Stripes are sorted by norm, so deltas between these indices are much smaller than raw ids.
        norms = materialize(
            with_offsets(
                norms, [], [*by, "norm_sq", "item_id"], offset=ITEM_INDEX_COLUMN
            )
        )
        indexed_norms = norms.withColumn("item_id", F.col(ITEM_INDEX_COLUMN))
        return (
            norms,
            build_norm_lower_bound_fn(indexed_norms, item_count, numbered=True),
            *stats,
        )

    (norms, norm_lower_bound, row_count, products, any_salted), split = (
        run_concurrently(
            ratings.sparkSession,
            compute_item_stats,
            lambda: split_by_score_count(ratings, by),
        )
    )

    def get_candidate_mask(dot_products: pa.Table) -> np.ndarray:
        threshold = min_dot
        if min_cosine > ROUNDING_TOLERANCE:
            item_norm = np.sqrt(dot_products["norm_sq"].to_numpy())
            min_partner_norm = np.maximum(
                item_norm, norm_lower_bound(dot_products["partner"])
            )
            threshold = np.maximum(
                threshold,
                (min_cosine - ROUNDING_TOLERANCE) * item_norm * min_partner_norm,
            )
        return ~(dot_products["dot"].to_numpy() < threshold)

    pair_cols = ["item_id", "partner_id"]
    dot_products = compute_striped_dot_products(
        split, norms, row_count or 0, products or 0, get_candidate_mask, by
    )
    is_candidate = F.col("dot") >= min_dot
    if min_cosine > ROUNDING_TOLERANCE:
        is_candidate &= F.col("dot") >= (min_cosine - ROUNDING_TOLERANCE) * F.col(
            "norm_sq"
        )
    dot_products = dot_products.filter(is_candidate | (F.col("salt") > 0))
    has_partial_sums = any_salted or split.rescored is not None
    join_keys = ["partner", *by]
    # Without hot partner keys, one shuffle serves both the final aggregation and the partner join.
    reuse_shuffle = (
        has_partial_sums
        and ITEM_INDEX_COLUMN in norms.columns
        and min_cosine >= _SELECTIVE_COSINE
    )
    dot_products = (
        dot_products.repartition(*join_keys) if reuse_shuffle else dot_products
    )
    if has_partial_sums:
        partial_sums = dot_products.groupBy("item_id", "partner", "norm_sq", *by)
        dot_products = partial_sums.agg(F.sum("dot").alias("dot")).filter(is_candidate)

    partners = norms.select(get_partner_column(norms), "item_id", "norm_sq", *by)
    partners = partners.toDF("partner", "partner_id", "partner_norm_sq", *by)
    pairs = (
        dot_products.join(partners, join_keys)
        if reuse_shuffle
        else lookup_join(dot_products, partners, join_keys)
    )
    pairs = pairs.select(
        *by,
        F.least(*pair_cols).alias("item_a"),
        F.greatest(*pair_cols).alias("item_b"),
        "dot",
        _cosine("norm_sq", "partner_norm_sq"),
    )
    return threshold_pairs(pairs, min_cosine)


def _cosine(norm_sq_a: str, norm_sq_b: str) -> Column:
    return F.try_divide("dot", F.sqrt(F.col(norm_sq_a) * F.col(norm_sq_b))).alias(
        "cosine"
    )


def symmetrize_pairs(
    pairs: DataFrame, target_col: str = "similar_item_id"
) -> DataFrame:
    """Expand each pair into two rows, one per direction from ``item_id`` to ``target_col``."""
    directions = [
        F.struct(F.col(src).alias("item_id"), F.col(dst).alias(target_col))
        for src, dst in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    return pairs.select(F.inline(F.array(*directions)), "*").drop("item_a", "item_b")


def top_cosines(
    pairs: DataFrame, max_neighbours: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each item's top neighbours by cosine, breaking ties by smaller ``similar_item_id``."""
    return _top_k_links(symmetrize_pairs(pairs), max_neighbours, by)


def _top_k_links(links: DataFrame, max_neighbours: int, by: Sequence[str]) -> DataFrame:
    order_by = [round9("cosine").desc(), "similar_item_id"]
    return top_k_per_key(links, ["item_id", *by], order_by, max_neighbours)


def neighbour_lists(
    pairs: DataFrame, max_neighbours: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``top_cosines`` normalized so that each item's top neighbour has ``similarity`` 1.

    Similarities are null if the top cosine is 0, which cannot happen with a positive threshold.
    """
    return normalized_neighbour_lists(symmetrize_pairs(pairs), max_neighbours, by)


def normalized_neighbour_lists(
    links: DataFrame, max_neighbours: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``neighbour_lists`` from directed ``item_id`` to ``similar_item_id`` links."""
    top_cosine = F.max(F.when(F.col("rank") == 1, F.col("cosine")))
    similarity = F.try_divide(
        "cosine", top_cosine.over(Window.partitionBy("item_id", *by))
    )
    return _top_k_links(links, max_neighbours, by).select(
        *by, "item_id", "rank", "similar_item_id", similarity.alias("similarity")
    )


def pack_neighbours(neighbours: DataFrame) -> DataFrame:
    """Pack neighbours into *item lists*: sorted (item_id, weight) ``entries`` per ``item_id``."""
    return to_nested(neighbours, "item_id", "similar_item_id", "similarity")


def packed_neighbour_lists(
    ratings: DataFrame, pairs: DataFrame, max_neighbours: int
) -> DataFrame:
    """Build packed ``neighbour_lists`` from the ``similar_pairs`` of materialized ``ratings``."""
    if is_broadcastable(ratings):
        return pack_neighbours(neighbour_lists(pairs, max_neighbours))
    return build_top_link_lists(symmetrize_pairs(pairs), max_neighbours)


def unpack_neighbours(item_lists: DataFrame) -> DataFrame:
    """Explode item lists into one row per neighbour; the inverse of ``pack_neighbours``."""
    return from_nested(item_lists, "item_id", "similar_item_id", "similarity")


def ratings_and_pairs(
    interactions: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``active_ratings`` and ``similar_pairs`` for items with enough rows."""

    def filter_items(norms: DataFrame) -> DataFrame:
        return filter_rare_items(norms, interactions, params.min_item_rows, by)

    ratings = materialize_ratings(interactions, params, by)
    return ratings, similar_pairs(ratings, params.min_cosine, by, filter_items)


def item_cosines(
    interactions: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``similar_pairs`` from the eligible rows of ``interactions``."""
    _, pairs = ratings_and_pairs(interactions, params, by)
    return pairs


def item_similarities(
    interactions: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute item neighbours as ``item_id``, ``rank``, ``similar_item_id`` and ``similarity``.

    If ``by`` is given, neighbours are computed independently per non-null value of those columns.
    """
    ratings, pairs = ratings_and_pairs(interactions, params, by)
    if by or is_broadcastable(ratings):
        return neighbour_lists(pairs, params.max_neighbours, by)
    return unpack_neighbours(
        build_top_link_lists(symmetrize_pairs(pairs), params.max_neighbours)
    )
