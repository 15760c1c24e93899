"""Alternatives to the standard model's similarity measure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import variants
from nearshelf.operators.filters import active_ratings, popular_items
from nearshelf.operators.sessions import next_items, session_neighbours
from nearshelf.operators.similarity import item_similarities
from nearshelf.operators.strong_pairs import strong_item_pairs
from nearshelf.params import DEFAULT_PARAMS
from nearshelf.plans import definitions as sql
from nearshelf.plans.shop import (
    ESTABLISHED_ITEM_PARAMS,
    MAY_START,
    PAGE_SIZE,
    read_interactions,
)
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most similar users for each user."""
    return variants.similar_users(read_interactions(spark, data_dir))


_TRANSPOSED_ROWS = (
    f"SELECT item_id AS user_id, user_id AS item_id, score FROM ({sql.USABLE_ROWS})"
)
SIMILAR_USERS_SQL = f"""
    SELECT item_id AS user_id, rank, similar_item_id AS similar_user_id, similarity
    FROM ({sql.neighbours(_TRANSPOSED_ROWS)})"""


def user_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 100 items per user with user-based collaborative filtering."""
    interactions = read_interactions(spark, data_dir)
    count = DEFAULT_PARAMS.num_recommendations
    return variants.user_based_recommendations(
        interactions, variants.similar_users(interactions), count
    )


_USER_BASED_SCORES = f"""
    WITH likes AS (
        SELECT user_id, item_id, max(score) AS liking FROM ({sql.POSITIVE_ROWS}) GROUP BY 1, 2)
    FROM (SELECT n.user_id, item_id, round(sum(similarity * liking), 9) AS score
          FROM ({SIMILAR_USERS_SQL}) n JOIN likes ON likes.user_id = similar_user_id GROUP BY 1, 2)
    ANTI JOIN likes USING (user_id, item_id)"""
USER_BASED_RECOMMENDATIONS_SQL = sql.top_k_items(_USER_BASED_SCORES, 100)


def similarities_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item neighbours separately for each market in a single pass."""
    accounts = read_table(spark, data_dir, "user_accounts")
    return variants.market_neighbours(read_interactions(spark, data_dir), accounts)


_ROWS_BY_MARKET = f"""
    SELECT user_id, item_id, score,
           coalesce(nullif(lower(trim(market, ' ')), ''), 'unknown') AS market
    FROM ({sql.USABLE_ROWS}) LEFT JOIN user_accounts USING (user_id)"""
SIMILARITIES_PER_MARKET_SQL = sql.neighbours(_ROWS_BY_MARKET, by="market,")


def time_decayed_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item neighbours as of May 1, decaying scores with a 30-day half-life."""
    decayed = variants.decayed_scores(
        read_interactions(spark, data_dir), MAY_START, timedelta(days=30)
    )
    return item_similarities(decayed)


_BEFORE_MAY = sql.usable(f"occurred_at < '{MAY_START}'")
TIME_DECAYED_SIMILARITIES_SQL = sql.neighbours(f"""
    SELECT user_id, item_id, score * pow(
        0.5, (epoch_us(TIMESTAMPTZ '{MAY_START}') - epoch_us(occurred_at)) / 86400e6 / 30) AS score
    FROM ({sql.latest(_BEFORE_MAY)})""")


def session_item_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that co-occur in sessions, splitting sessions at gaps of more than 30 minutes."""
    return session_neighbours(read_interactions(spark, data_dir), timedelta(minutes=30))


_SESSION_ITEMS = f"""
    SELECT DISTINCT [user_id, count(*) FILTER (pause > 1800e6) OVER timeline] AS user_id,
           item_id, 1::DOUBLE AS score
    FROM (SELECT *, epoch_us(occurred_at) - lag(epoch_us(occurred_at)) OVER (
              PARTITION BY user_id ORDER BY occurred_at) AS pause
          FROM ({sql.usable("occurred_at IS NOT NULL")})) paused
    WINDOW timeline AS (PARTITION BY paused.user_id ORDER BY occurred_at)"""
SESSION_ITEM_SIMILARITIES_SQL = f"""
    SELECT item_id, rank, similar_item_id, dot::BIGINT AS shared_sessions, cosine
    FROM ({sql.top_cosines(sql.eligible(_SESSION_ITEMS))})"""


def next_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items users most often liked next after each item, such as sequels."""
    return next_items(read_interactions(spark, data_dir), PAGE_SIZE)


_ITEM_TRANSITIONS = f"""
    SELECT item_id, next_item_id, count(*) AS user_count,
           count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
    FROM (SELECT item_id, lead(item_id) OVER (
              PARTITION BY user_id ORDER BY min(occurred_at), item_id) AS next_item_id
          FROM ({sql.eligible(sql.POSITIVE_ROWS)}) WHERE occurred_at IS NOT NULL
          GROUP BY user_id, item_id)
    WHERE next_item_id IS NOT NULL GROUP BY 1, 2"""
NEXT_ITEM_SUGGESTIONS_SQL = f"""
    SELECT item_id, rank, next_item_id, user_count, share
    FROM ({sql.ranked(_ITEM_TRANSITIONS, "item_id", "user_count DESC, next_item_id", 10)})"""


def centred_cosine_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item neighbours by adjusted cosine similarity, which removes user rating bias."""
    return variants.centred_cosines(active_ratings(read_interactions(spark, data_dir)))


_CENTRED_RATINGS = f"""
    FROM (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS score
          FROM (SELECT user_id, item_id, avg(score) AS rating
                FROM ({sql.eligible(sql.POSITIVE_ROWS)}) GROUP BY 1, 2))
    QUALIFY sum(score * score) OVER (PARTITION BY item_id) >= 1e-9"""
CENTRED_COSINE_SIMILARITIES_SQL = f"""
    SELECT item_id, rank, similar_item_id, cosine FROM ({sql.top_cosines(_CENTRED_RATINGS)})"""


def item_association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association measures for item pairs liked by at least three active users, with lift > 1."""
    ratings = materialize_table(active_ratings(read_interactions(spark, data_dir)))
    return variants.association_measures(ratings, min_shared_users=3)


ITEM_ASSOCIATION_MEASURES_SQL = f"""
    WITH likes AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS fans
        FROM (SELECT DISTINCT user_id, item_id FROM ({sql.eligible(sql.POSITIVE_ROWS)})))
    SELECT item_a, item_b, s AS shared_users, s / a AS confidence_ab, s / b AS confidence_ba,
           s * n / (a * b) AS lift, s / (a + b - s) AS jaccard
    FROM (SELECT x.item_id AS item_a, y.item_id AS item_b, x.fans AS a, y.fans AS b,
                 count(*) AS s, (SELECT count(DISTINCT user_id) FROM likes) AS n
          FROM likes x JOIN likes y USING (user_id) WHERE x.item_id < y.item_id
          GROUP BY 1, 2, 3, 4)
    WHERE s >= 3 AND s * n > a * b"""


def new_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten established items by tag similarity for each cold-start item."""
    established_items = popular_items(
        read_interactions(spark, data_dir), ESTABLISHED_ITEM_PARAMS.min_item_rows
    )
    catalog = read_table(spark, data_dir, "item_catalog")
    return variants.tag_neighbours(
        catalog, established_items, PAGE_SIZE, max_items_per_tag=500
    )


_TAG_COSINES = f"""
    WITH cleaned AS (
        SELECT DISTINCT item_id, lower(trim(unnest(tag_list), ' ')) AS tag FROM item_catalog),
    tagged AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS tags, item_id IN (
            SELECT item_id FROM ({sql.USABLE_ROWS}) GROUP BY 1 HAVING count(*) >= 5) AS established
        FROM (FROM cleaned WHERE tag <> '' QUALIFY count(*) OVER (PARTITION BY tag) <= 500))
    SELECT x.item_id, y.item_id AS similar_item_id, count(*) AS shared_tags,
           count(*) / sqrt(max(x.tags * y.tags)) AS cosine
    FROM tagged x JOIN tagged y USING (tag) WHERE y.established AND NOT x.established
    GROUP BY 1, 2"""
NEW_ITEM_NEIGHBOURS_SQL = f"""
    SELECT item_id, rank, similar_item_id, shared_tags, cosine
    FROM ({sql.ranked(_TAG_COSINES, "item_id", "round(cosine, 9) DESC, similar_item_id", 10)})"""


def approx_item_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a cosine similarity of at least 0.4, without filtering users by activity."""
    return strong_item_pairs(
        read_interactions(spark, data_dir), min_users=10, min_cosine=0.4
    )
