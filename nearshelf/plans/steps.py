"""Queries that run individual stages of the model pipeline on the full interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.model import fit
from nearshelf.operators import (
    cooccurrence,
    feeds,
    filters,
    index,
    profiles,
    ranking,
    recommend,
    similarity,
)
from nearshelf.params import DEFAULT_PARAMS
from nearshelf.plans import definitions as sql
from nearshelf.plans.shop import ESTABLISHED_ITEM_PARAMS, read_interactions
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table

_USABLE_SUGGESTIONS = """
    FROM feed_candidates WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(weight)"""


def positive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive interactions, the only rows that determine activity status and profiles."""
    interactions = filters.positive_interactions(read_interactions(spark, data_dir))
    return interactions.select("user_id", "item_id", "score")


POSITIVE_INTERACTIONS_SQL = (
    f"SELECT user_id, item_id, score::FLOAT AS score FROM ({sql.POSITIVE_ROWS})"
)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's interaction counts and status: too new, active or too active."""
    return filters.user_activity(read_interactions(spark, data_dir))


ACTIVE_USERS_SQL = f"""
    SELECT user_id, count(*) AS usable_rows, count(*) FILTER (score > 0) AS positive_rows,
           CASE WHEN positive_rows < 2 THEN 'too_new' WHEN positive_rows > 500 THEN 'too_active'
                ELSE 'active' END AS status
    FROM ({sql.USABLE_ROWS}) GROUP BY user_id"""


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with at least five usable interactions."""
    return filters.popular_items(
        read_interactions(spark, data_dir), ESTABLISHED_ITEM_PARAMS.min_item_rows
    )


POPULAR_ITEMS_SQL = f"""
    SELECT item_id, count(*) AS row_count FROM ({sql.USABLE_ROWS}) GROUP BY 1 HAVING row_count >= 5"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each active user's liked items into those from their top 30 interactions and the rest."""
    ratings = filters.active_ratings(read_interactions(spark, data_dir))
    return profiles.user_profiles(ratings, DEFAULT_PARAMS.profile_size)


USER_PROFILES_SQL = f"""
    SELECT user_id, positive_rows,
           list_sort(list(DISTINCT item_id) FILTER (place <= 30)) AS kept_items,
           list_sort(list(DISTINCT item_id) FILTER (place > 30)) AS abandoned_items
    FROM ({sql.ranked_positive_rows()}) GROUP BY 1, 2"""


def eligible_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usable interactions between active users and established items."""
    interactions = read_interactions(spark, data_dir).select(
        "user_id", "item_id", "score"
    )
    return filters.eligible_interactions(interactions, ESTABLISHED_ITEM_PARAMS)


ELIGIBLE_INTERACTIONS_SQL = f"""
    SELECT user_id, item_id, score::FLOAT AS score
    FROM ({sql.eligible(params=ESTABLISHED_ITEM_PARAMS)})"""


def item_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from items to active users and scores, in sorted blocks of 1,000."""
    return index.item_user_lists(
        filters.active_ratings(read_interactions(spark, data_dir))
    )


ITEM_USER_LISTS_SQL = f"""
    SELECT item_id, ((place - 1) // 1000 + 1)::INT AS block_no,
           list(struct_pack(user_id, score := score::FLOAT) ORDER BY place) AS entries
    FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id, score) AS place
          FROM ({sql.eligible()}))
    GROUP BY 1, 2"""


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's squared L2 norm over active users' scores."""
    return similarity.item_norms(
        filters.active_ratings(read_interactions(spark, data_dir))
    )


ITEM_NORMS_SQL = f"""
    SELECT item_id, count(*) AS row_count, sum(score * score) AS norm_sq
    FROM ({sql.eligible()}) GROUP BY 1"""


def item_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence matrix: dot products of item pairs that share an active user."""
    ratings = materialize_table(
        filters.active_ratings(read_interactions(spark, data_dir))
    )
    pairs = cooccurrence.build_cooccurrence_pairs(ratings)
    return cooccurrence.compute_item_dot_products(pairs).withColumn(
        "dot", round9("dot")
    )


ITEM_DOT_PRODUCTS_SQL = f"""
    SELECT item_a, item_b, count(DISTINCT user_id) AS shared_users, count(*) AS product_count,
           round(sum(product), 9) AS dot
    FROM ({sql.products(sql.eligible())}) GROUP BY 1, 2"""


def item_cosine_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw cosine similarities for item pairs that meet the threshold, in both directions."""
    pairs = similarity.item_cosines(read_interactions(spark, data_dir)).drop("dot")
    return similarity.symmetrize_pairs(pairs, "other_item_id")


ITEM_COSINE_MATRIX_SQL = f"""
    SELECT item_id, similar_item_id AS other_item_id, cosine
    FROM ({sql.symmetrize_pairs(sql.cosines(sql.eligible()))})"""


def recommendation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source item's contribution to each of a user's candidates, before aggregation."""
    model = fit(read_interactions(spark, data_dir))
    return recommend.recommendation_candidates(model.ratings, model.item_lists)


RECOMMENDATION_CANDIDATES_SQL = sql.contributions()


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's scored candidates before top-k selection."""
    return fit(read_interactions(spark, data_dir)).candidates


CANDIDATE_SCORES_SQL = sql.candidates()


def top_k_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-scoring interactions for each item."""
    interactions = filters.usable_interactions(read_interactions(spark, data_dir))
    top_k = ranking.top_k_per_key(
        interactions, ["item_id"], [F.desc("score"), "user_id"], 30
    )
    return top_k.select("item_id", "rank", "user_id", "score")


TOP_K_PER_KEY_SQL = f"""
    SELECT item_id, rank, user_id, score::FLOAT AS score
    FROM ({sql.ranked(sql.USABLE_ROWS, "item_id", "score DESC, user_id", 30)})"""


def merge_top_k_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five suggestions by weight across all external feeds."""
    return feeds.merge_top_lists(read_table(spark, data_dir, "feed_candidates"), 5)


_TOP_K_PER_FEED = sql.ranked(
    _USABLE_SUGGESTIONS, "user_id, feed", "weight DESC, item_id", 5, "nth"
)
MERGE_TOP_K_LISTS_SQL = f"""
    SELECT user_id, list(struct_pack(item_id, weight) ORDER BY rank) AS entries
    FROM ({sql.ranked(_TOP_K_PER_FEED, "user_id", "weight DESC, item_id", 5)}) GROUP BY 1"""


def normalize_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each external suggestion's weight by the maximum for its user and feed."""
    suggestions = feeds.filter_valid_suggestions(
        read_table(spark, data_dir, "feed_candidates")
    )
    return ranking.normalize_by_max(suggestions, ["user_id", "feed"])


NORMALIZE_BY_MAX_SQL = f"""
    SELECT user_id, feed, item_id, weight,
           weight / nullif(max(weight) OVER (PARTITION BY user_id, feed), 0) AS scaled_weight
    {_USABLE_SUGGESTIONS}"""
