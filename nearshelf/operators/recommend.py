"""Score and rank the neighbours of each user's items.

Every rated item not flagged ``abandoned`` is a *source*, even with a zero or negative score.
Its neighbours are *candidates* unless flagged ``kept``, so other rated items can be recommended.

The functions take ``active_ratings`` and ``item_lists``, which has one row of neighbour
``entries`` per item. Both are scanned for size before the join, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.operators.filters import (
    active_ratings,
    merge_duplicate_ratings,
    usable_interactions,
)
from nearshelf.operators.frames import union_all
from nearshelf.operators.joins import is_broadcastable, lookup_join, spread
from nearshelf.operators.profiles import profile_items
from nearshelf.operators.ranking import to_nested, top_k_per_key
from nearshelf.operators.shared_lists import with_anchors
from nearshelf.operators.weighted_lists import (
    WeightedLists,
    best_entries,
    contributions,
    weighted_lists_from_sources,
    sum_lists,
)
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize_table

# Users with more rating rows than this are treated as skewed and scored across several tasks.
MAX_ROWS_SCORED_TOGETHER = 20_000


def to_neighbour_arrays(item_lists: DataFrame) -> DataFrame:
    """Return a lookup table of parallel ``neighbour_ids`` and ``similarities`` arrays."""
    arrays, _ = prepare_neighbour_lookup(item_lists)
    return arrays


def prepare_neighbour_lookup(item_lists: DataFrame) -> tuple[DataFrame, bool]:
    """Return the ``to_neighbour_arrays`` lookup table and whether it is broadcast."""
    arrays = item_lists.select(
        "item_id",
        F.col("entries.item_id").alias("neighbour_ids"),
        F.col("entries.weight").alias("similarities"),
    )
    can_broadcast = is_broadcastable(arrays, values_per_row=2 * F.size("neighbour_ids"))
    return F.broadcast(arrays) if can_broadcast else arrays, can_broadcast


def recommendation_candidates(
    ratings: DataFrame, item_lists: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return each ``source_item_id``'s contribution to each candidate ``item_id``, per user.

    A ``contribution`` is the similarity times the sum of the source's distinct scores, or the
    similarity alone in boolean mode.
    """
    is_blocked = F.bool_or("blocked").over(Window.partitionBy("user_id", "item_id"))

    def drop_blocked(candidates: DataFrame) -> DataFrame:
        return (
            candidates.withColumn("blocked", is_blocked)
            .filter(~F.col("blocked"))
            .drop("blocked")
        )

    return _aggregate_candidates(
        ratings, item_lists, params, drop_blocked, contributions
    )


def candidate_scores(
    ratings: DataFrame, item_lists: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return each user's candidates with ``source_count`` and summed contributions as ``score``."""
    return _aggregate_candidates(
        ratings, item_lists, params, _sum_contributions, sum_lists
    )


def recommend(
    ratings: DataFrame,
    item_lists: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    unseen_only: bool = False,
) -> DataFrame:
    """Return each user's top candidates as ``user_id``, ``rank``, ``item_id`` and ``score``.

    Items flagged ``kept`` are always excluded. ``unseen_only`` also excludes every other item the
    user has a row for: those disliked, seen without a rating, or truncated from their profile.
    """
    count = params.num_recommendations

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        return top_k_items(_sum_contributions(candidates), count)

    rank_lists = partial(sum_lists, count=count)
    return _aggregate_candidates(
        ratings, item_lists, params, rank_candidates, rank_lists, unseen_only
    )


def recommendation_lists(
    ratings: DataFrame, item_lists: DataFrame, params: ModelParams = DEFAULT_PARAMS
) -> DataFrame:
    """Like ``recommend``, but return one row of sorted (item_id, weight) ``entries`` per user."""
    count = params.num_recommendations

    def rank_and_nest(candidates: DataFrame) -> DataFrame:
        return to_nested(
            top_k_items(_sum_contributions(candidates), count),
            "user_id",
            "item_id",
            "score",
        )

    return _aggregate_candidates(
        ratings, item_lists, params, rank_and_nest, partial(best_entries, count=count)
    )


def recommend_for_recent_users(
    interactions: DataFrame,
    recent: DataFrame,
    item_lists: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Recommend to the users in ``recent`` from all their ``interactions``, without refitting."""
    recent_users = usable_interactions(recent).select("user_id").distinct()
    user_ratings = lookup_join(
        merge_duplicate_ratings(interactions), recent_users, ["user_id"], "semi"
    )
    return recommend(
        materialize_table(active_ratings(user_ratings, params)), item_lists, params
    )


def top_k_items(
    candidates: DataFrame, count: int, *extra_cols: str, owner: str = "user_id"
) -> DataFrame:
    """Rank the ``count`` highest-scoring items per ``owner``; ties go to the smaller item id."""
    ranked = top_k_per_key(candidates, [owner], [F.desc("score"), "item_id"], count)
    return ranked.select(owner, "rank", "item_id", "score", *extra_cols)


def _aggregate_candidates(
    ratings: DataFrame,
    item_lists: DataFrame,
    params: ModelParams,
    aggregate_rows: Callable[[DataFrame], DataFrame],
    aggregate_lists: Callable[[WeightedLists], DataFrame],
    unseen_only: bool = False,
) -> DataFrame:
    """Apply ``aggregate_rows`` to the expanded candidates of regular users and any skewed users.

    A regular user's neighbour lists are co-located before they are exploded, so summing and
    ranking need no further shuffle. A lookup table too large to broadcast would dominate the
    shuffle, so ``aggregate_lists`` is used instead, which needs each list once per block of users.
    A skewed user's rows are not repartitioned by user. They are pre-aggregated and shuffled by
    user and candidate, which distributes them evenly.
    """
    neighbours, is_broadcast = prepare_neighbour_lookup(item_lists)

    def select_user_items(df: DataFrame) -> DataFrame:
        return (
            profile_items(df, params.profile_size)
            .withColumn("held_back", F.col("kept") | F.lit(unseen_only))
            .filter(F.col("held_back") | ~F.col("abandoned"))
        )

    def build_sources(df: DataFrame) -> DataFrame:
        return lookup_join(select_user_items(df), neighbours, ["item_id"], "left")

    is_skewed = F.col("user_size") > MAX_ROWS_SCORED_TOGETHER
    row_count, has_skewed_users = ratings.agg(
        F.count("*"), F.bool_or(is_skewed)
    ).first()
    regular_ratings = ratings.filter(~is_skewed)
    estimated_entries = row_count * params.max_neighbours
    if is_broadcast:
        # A broadcast join preserves the partitioning, so Spark eliminates the second shuffle.
        sources = build_sources(
            spread(regular_ratings, "user_id", grows_to=estimated_entries)
        )
        sources = spread(sources, "user_id", grows_to=estimated_entries)
        results = [aggregate_rows(_expand_candidates(sources, params.boolean_data))]
    else:
        factor = F.when(
            ~F.col("abandoned"), 1.0 if params.boolean_data else F.col("total")
        )
        sources = select_user_items(
            spread(regular_ratings, "user_id", grows_to=row_count)
        )
        sources = with_anchors(sources, "user_id", "item_id", regular_ratings)
        avg_neighbours = neighbours.agg(F.avg(F.size("neighbour_ids"))).first()[0] or 0
        # Popular items may have more neighbours than average.
        estimated_entries = row_count * (
            1 + max(avg_neighbours, params.max_neighbours / 2)
        )
        weighted = weighted_lists_from_sources(
            sources.withColumn("factor", factor), neighbours, estimated_entries
        )
        results = [aggregate_lists(weighted)]
    if has_skewed_users:
        sources = build_sources(ratings.filter(is_skewed))
        results.append(aggregate_rows(_expand_candidates(sources, params.boolean_data)))
    return union_all(results)


def _expand_candidates(sources: DataFrame, boolean_data: bool) -> DataFrame:
    """Explode to one row per user, source and neighbour, plus a ``blocked`` row per excluded item."""
    source_id_array = F.array("item_id")
    item_ids = F.coalesce(
        F.when(~F.col("abandoned"), F.concat(source_id_array, "neighbour_ids")),
        source_id_array,
    )
    position = F.col("place")
    similarity = F.get("similarities", position - 1)
    contribution = similarity if boolean_data else similarity * F.col("total")
    return (
        sources.select("*", F.posexplode(item_ids).alias("place", "reached_id"))
        .filter((position > 0) | F.col("held_back"))
        .select(
            "user_id",
            F.col("item_id").alias("source_item_id"),
            F.col("reached_id").alias("item_id"),
            contribution.alias("contribution"),
            (position == 0).alias("blocked"),
        )
    )


def _sum_contributions(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("source_count"),
            round9(F.sum("contribution")).alias("score"),
            F.bool_or("blocked").alias("blocked"),
        )
        .filter(~F.col("blocked"))
        .drop("blocked")
    )
