"""Compute item-pair dot products without shuffling one row per pair.

Uses the *stripes* pattern (Lin and Dyer, 2010): each user's pairs are keyed by the item with the
smaller norm, with its partners packed into one array. Popular items therefore receive few
stripes, and those are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import salt_bucket_count, salt_bucket_id
from nearshelf.operators.cooccurrence import (
    ScoreListSplit,
    compute_rating_products,
    product_sum,
    score_aggregates,
)
from nearshelf.operators.joins import broadcast_if_small, lookup_join
from nearshelf.operators.pairs import slice_after, is_paired_in_tile, pack_tiles
from nearshelf.operators.parcels import reduce_by, sum_columns
from nearshelf.sources.scratch import materialize

# Items with more rows than this are salted so that several tasks aggregate their products.
ROWS_PER_SALT = 5_000

# Column holding an item's global index, ordered by norm and then by id.
ITEM_INDEX_COLUMN = "_number"


def salt_count(row_count: Column) -> Column:
    """Return the number of salt buckets for an item with ``row_count`` rows."""
    return salt_bucket_count(row_count, ROWS_PER_SALT)


def compute_striped_dot_products(
    split: ScoreListSplit,
    norms: DataFrame,
    row_count: int,
    products: float,
    candidate_filter: Callable[[pa.Table], np.ndarray],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``dot`` per ``item_id`` (with its ``norm_sq``), ``partner`` and ``salt``.

    ``salt`` is 0 for a complete dot product and positive for a partial sum. Complete dot products
    are emitted by the aggregating task only where ``candidate_filter`` is true.

    ``norms`` is a materialized table with each eligible item's ``row_count`` and ``norm_sq``. The
    ``row_count`` and ``products`` arguments estimate the total number of ratings for those items
    and the number of products to sum.

    ``partner`` holds the ``ITEM_INDEX_COLUMN`` value if ``norms`` has one, otherwise the item id.
    """
    item_keys = ["item_id", *by]
    index_cols = [name for name in norms.columns if name == ITEM_INDEX_COLUMN]
    norms = norms.select(
        *item_keys,
        *index_cols,
        "norm_sq",
        salt_count(F.col("row_count")).alias("salts"),
    )
    if split.rescored is not None:
        # These items also get contributions from outside the stripes, so mark their sums partial.
        rescored_items = split.rescored.select(
            *item_keys, F.lit(2).alias("least")
        ).distinct()
        norms = lookup_join(norms, rescored_items, item_keys, "left")
        norms = norms.withColumn("salts", F.greatest("salts", "least")).drop("least")
        norms = broadcast_if_small(materialize(norms))

    def sum_products(entries: pa.Table) -> pa.Table:
        contributions = entries["factor"].to_numpy() * entries["value"].to_numpy()
        terms = entries.drop_columns(["factor", "value"]).append_column(
            "dot", pa.array(contributions)
        )
        if entries["value"].null_count:
            terms = terms.filter(entries["value"].is_valid())
        dot_products = sum_columns(terms, "dot")
        return dot_products.filter(
            (dot_products["salt"].to_numpy() > 0) | candidate_filter(dot_products)
        )

    stripes = _build_stripes(
        lookup_join(split.packed, norms, item_keys), split.any_large, row_count, by
    )
    if by:
        # Packed payloads are numeric only, so replace the group columns with a surrogate key.
        groups = (
            norms.select(*by)
            .distinct()
            .withColumn("_group", F.monotonically_increasing_id())
        )
        groups = broadcast_if_small(materialize(groups))
        stripes = lookup_join(stripes, groups, by).drop(*by)
    id_type = norms.schema["item_id"].dataType.simpleString()
    group_field = "_group bigint, " if by else ""
    partner_field = f"partner {'bigint' if index_cols else id_type}"
    schema = f"item_id {id_type}, norm_sq double, salt int, {group_field}{partner_field}, dot double"
    keys = ["item_id", "salt", *(["_group"] if by else [])]
    sorted_cols = ["partner"] if index_cols else []
    dot_products = reduce_by(
        stripes, keys, products, sum_products, schema, ascending=sorted_cols
    )
    if by:
        dot_products = lookup_join(dot_products, groups, ["_group"]).drop("_group")
    if split.rescored is None:
        return dot_products
    return dot_products.unionByName(
        _dot_products_from_rows(lookup_join(split.rescored, norms, item_keys), by)
    )


def get_partner_column(df: DataFrame) -> str:
    """Return the name of the column in ``df`` that identifies partner items in stripes."""
    return ITEM_INDEX_COLUMN if ITEM_INDEX_COLUMN in df.columns else "item_id"


def _dot_products_from_rows(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    partner_col = get_partner_column(ratings)
    partner = F.col("b")[partner_col].alias("partner")
    passthrough_cols = ["norm_sq", *{partner_col} - {"item_id"}]
    return (
        compute_rating_products(ratings, by, passthrough_cols, first_by=["norm_sq"])
        .select("user_id", *by, "a.item_id", "a.norm_sq", partner, "product")
        .distinct()
        .groupBy(*by, "item_id", "norm_sq", "partner")
        .agg(F.sum("product").alias("dot"), F.lit(1).alias("salt"))
    )


def _build_stripes(
    ratings: DataFrame, has_large_users: bool, row_count: int, by: Sequence[str]
) -> DataFrame:
    """Build stripes: for each user and item, the user's higher-norm items as parallel arrays.

    A user's contribution to a pair's dot product is ``factor`` times the partner's element of
    ``value``, which is null if the pair belongs to another tile. Most stripes are plain slices of
    their tile; only those for items with multiple scores or users split across tiles are computed
    element by element.
    """

    def compute_contributions(a: Column, position: Column) -> Column:
        partners = slice_after("members", position)
        contributions = F.transform(
            partners, lambda b: F.when(is_paired_in_tile(a, b), product_sum(a, b))
        )
        return F.when(a["scores"].isNotNull() | a["side"].isNotNull(), contributions)

    partner_col = get_partner_column(ratings)
    score_aggs = score_aggregates(F.col("score"))
    member_cols = list(dict.fromkeys(["item_id", "salts", "norm_sq", partner_col]))
    size_col = "user_size" if has_large_users else None
    tiles = pack_tiles(
        ratings,
        ["user_id", *by],
        member_cols,
        size_col,
        score_aggs,
        ["norm_sq"],
        row_count,
    )
    array_cols = {
        "ids": F.col("members")[partner_col],
        "totals": F.col("members.total"),
        "shares": F.transform("members", compute_contributions),
    }
    position = F.col("place")
    contributions = F.col("shares")[position]
    num_salts = F.col("a.salts")
    return (
        tiles.withColumns(array_cols)
        .select("*", F.posexplode("members").alias("place", "a"))
        .filter(position < F.size("ids") - 1)
        .select(
            *by,
            "a.item_id",
            "a.norm_sq",
            F.when(num_salts > 1, salt_bucket_id(num_salts, "user_id") + 1)
            .otherwise(0)
            .alias("salt"),
            F.when(contributions.isNull(), F.col("a.total"))
            .otherwise(1.0)
            .alias("factor"),
            slice_after("ids", position).alias("partner"),
            F.coalesce(contributions, slice_after("totals", position)).alias("value"),
        )
    )
