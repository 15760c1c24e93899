"""Item co-occurrence per user, with the *distinct* products of the user's scores for each pair."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import (
    array_sum,
    distinct_products,
    normalize_negative_zero,
)
from nearshelf.operators import pairs
from nearshelf.operators.joins import broadcast_if_small, lookup_join, lookup_pair_items
from nearshelf.operators.pairs import pack_tiles, build_partner_lists, explode_pairs
from nearshelf.operators.shared_lists import explode_arrays, reduce_with_lists
from nearshelf.sources.scratch import materialize

# Arrays of up to this many distinct scores are multiplied in-row; longer ones use a row per score.
MAX_PACKED_SCORES = 64


class ScoreListSplit(NamedTuple):
    """Ratings split by the strategy used to compute each user's score products.

    Attributes:
        packed: ratings of users with at most ``MAX_PACKED_SCORES`` distinct scores per item.
        rescored: ratings of the remaining users, or None if there are none.
        any_large: whether any user has more items than fit in one tile.
    """

    packed: DataFrame
    rescored: DataFrame | None
    any_large: bool


def split_by_score_count(ratings: DataFrame, by: Sequence[str] = ()) -> ScoreListSplit:
    """Split off users with too many distinct scores for one item, as that count is unbounded."""
    user_keys = ["user_id", *by]
    exceeds_limit = F.col("longest") > MAX_PACKED_SCORES
    user_stats = (
        ratings.filter(F.col("user_size") > min(MAX_PACKED_SCORES, pairs.BLOCK_SIZE))
        .groupBy(*user_keys, "item_id")
        .count()
        .groupBy(*user_keys)
        .agg(F.max("count").alias("longest"), F.count("*").alias("items"))
    )
    any_exceeds_limit, any_large = user_stats.agg(
        F.bool_or(exceeds_limit), F.max("items") > pairs.BLOCK_SIZE
    ).first()
    if not any_exceeds_limit:
        return ScoreListSplit(ratings, None, bool(any_large))
    rescored_users = broadcast_if_small(
        materialize(user_stats.filter(exceeds_limit).select(*user_keys))
    )
    packed, rescored = (
        lookup_join(ratings, rescored_users, user_keys, how) for how in ("anti", "semi")
    )
    return ScoreListSplit(packed, rescored, any_large)


def compute_rating_products(
    ratings: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the score ``product`` for each user's rating pairs ``a``, ``b`` of different items.

    Individual ratings are tiled, so even a single item pair is distributed across many tasks.
    Each rating keeps the ``carry`` columns. ``a`` sorts before ``b`` by ``first_by``, then by item.
    """
    a = F.col("a")
    b = F.col("b")
    member_cols = ["item_id", "score", *carry]
    tiles = pack_tiles(
        ratings, ["user_id", *by], member_cols, "user_size", first_by=first_by
    )
    rating_pairs = explode_pairs(build_partner_lists(tiles)).filter(
        a["item_id"] != b["item_id"]
    )
    return rating_pairs.withColumn(
        "product", normalize_negative_zero(a["score"] * b["score"])
    )


def build_cooccurrence_pairs(
    ratings: DataFrame, candidates_col: str | None = None
) -> DataFrame:
    """Aggregate the distinct score products per user and item pair, with ``item_a < item_b``.

    Returns their ``product_count`` and ``product_sum``. If ``candidates_col`` names an array column
    of ids per item, pairs in which neither item lists the other are dropped before being shuffled.
    ``ratings`` is read several times and should be materialized.
    """
    a = F.col("a")
    b = F.col("b")
    carry = [candidates_col] if candidates_col else []
    is_candidate = F.lit(True)
    if candidates_col:
        is_candidate = F.array_contains(a[candidates_col], b["item_id"])
        is_candidate |= F.array_contains(b[candidates_col], a["item_id"])
    keys = [
        F.col("user_id"),
        a["item_id"].alias("item_a"),
        b["item_id"].alias("item_b"),
    ]
    packed, rescored, any_large = split_by_score_count(ratings)
    size_col = "user_size" if any_large else None
    aggregates = score_aggregates(F.col("score"))
    tiles = pack_tiles(packed, ["user_id"], ["item_id", *carry], size_col, aggregates)
    packed_pairs = (
        _compute_packed_products(tiles)
        .filter(is_candidate)
        .select(*keys, "product_count", "product_sum")
    )
    if rescored is None:
        return packed_pairs
    products = (
        compute_rating_products(rescored, carry=carry)
        .filter(is_candidate)
        .select(*keys, "product")
        .distinct()
    )
    per_pair = products.groupBy("user_id", "item_a", "item_b")
    return packed_pairs.union(per_pair.agg(F.count("*"), F.sum("product")))


def _compute_packed_products(tiles: DataFrame) -> DataFrame:
    a = F.col("a")
    b = F.col("b")
    position = F.col("place")
    per_partner_exprs = {
        "counts": F.transform("partners", lambda partner: _product_count(a, partner)),
        "sums": F.transform("partners", lambda partner: product_sum(a, partner)),
    }
    multi_score_cols = {
        name: F.when(a["scores"].isNotNull(), expr)
        for name, expr in per_partner_exprs.items()
    }
    partner_score_count = F.when(
        (a["total"] != 0) & b["scores"].isNotNull(), F.size(b["scores"])
    )
    return explode_pairs(
        build_partner_lists(tiles).withColumns(multi_score_cols)
    ).withColumns(
        {
            "product_count": F.coalesce(
                F.col("counts")[position], partner_score_count, F.lit(1)
            ),
            "product_sum": F.coalesce(F.col("sums")[position], a["total"] * b["total"]),
        }
    )


def compute_item_dot_products(user_pairs: DataFrame) -> DataFrame:
    """Sum co-occurrence pairs across users into ``shared_users``, ``product_count`` and ``dot``."""
    return user_pairs.groupBy("item_a", "item_b").agg(
        F.count("*").alias("shared_users"),
        F.sum("product_count").alias("product_count"),
        F.sum("product_sum").alias("dot"),
    )


def find_co_liked_pairs(ratings: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Return one row per candidate pair and ``user_id`` who likes both of its items.

    ``candidate_pairs`` must be distinct and materialized; no other pairs are generated. Each pair
    is keyed by its lower-degree item to keep the adjacency lists short, and each liked item's list
    is intersected with the user's likes, which are bounded. The key item is returned as
    ``item_id`` and its partner as ``other``.
    """
    endpoints = candidate_pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item_id")
    )
    a = F.col("item_a")
    b = F.col("item_b")
    key_by_a = F.col("count_a") <= F.col("count_b")
    adjacency_lists = materialize(
        lookup_pair_items(candidate_pairs, endpoints.groupBy("item_id").count())
        .groupBy(F.when(key_by_a, a).otherwise(b).alias("item_id"))
        .agg(F.collect_list(F.when(key_by_a, b).otherwise(a)).alias("listed"))
    )
    like_keys = ["user_id", "item_id"]

    def intersect_with_likes(table: pa.Table) -> pa.Table:
        key_changed = np.logical_or(*(np.diff(table[name]) != 0 for name in like_keys))
        table = table.filter(np.append(True, key_changed))
        candidates = explode_arrays(table, ["listed"]).rename_columns(
            {"listed": "other"}
        )
        user_likes = table.select(like_keys)
        return candidates.join(
            user_likes, ["user_id", "other"], like_keys, "left semi", use_threads=False
        )

    likes = ratings.filter(F.col("score") > 0).select(
        *(F.col(key).cast("bigint") for key in like_keys)
    )
    adjacency_lists = adjacency_lists.withColumn(
        "listed", F.col("listed").cast("array<bigint>")
    )
    estimated_entries = likes.count() * (
        1 + (adjacency_lists.agg(F.avg(F.size("listed"))).first()[0] or 0)
    )
    schema = "user_id bigint, item_id bigint, other bigint"
    return reduce_with_lists(
        likes,
        "user_id",
        adjacency_lists,
        estimated_entries,
        intersect_with_likes,
        schema,
    )


def count_likes_per_item(ratings: DataFrame) -> DataFrame:
    """Count the distinct users who rated each item positively, as ``fans``."""
    likes = ratings.filter(F.col("score") > 0)
    return likes.groupBy("item_id").agg(F.count_distinct("user_id").alias("fans"))


def score_aggregates(score: Column) -> dict[str, Column]:
    """Return aggregate expressions over a user's distinct scores for an item, ignoring nulls.

    ``total`` is their sum. ``scores`` collects them, and is null unless there is more than one.
    """
    return {
        "total": F.sum(score),
        "scores": F.when(F.count(score) > 1, F.collect_list(score)),
    }


def product_sum(a: Column, b: Column) -> Column:
    """Sum the distinct score products of two structs with the ``score_aggregates`` fields.

    Duplicate non-zero products require multiple scores on both sides. Spark has no codegen for
    this expression, so callers use it only when ``a`` has multiple scores and otherwise multiply
    the totals.
    """
    return F.when(
        a["scores"].isNull() | b["scores"].isNull(), a["total"] * b["total"]
    ).otherwise(array_sum(distinct_products(a["scores"], b["scores"])))


def _product_count(a: Column, b: Column) -> Column:
    scores = (F.coalesce(side["scores"], F.array(side["total"])) for side in (a, b))
    return F.size(distinct_products(*scores))
