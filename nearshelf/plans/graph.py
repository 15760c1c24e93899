"""Queries over the item similarity graph and the user-item interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.graph.communities import detect_communities
from nearshelf.graph.components import find_connected_components
from nearshelf.graph.core import find_k_core
from nearshelf.graph.walks import centrality, find_related_items
from nearshelf.operators.similarity import item_cosines, item_similarities
from nearshelf.plans import definitions as sql
from nearshelf.plans.shop import read_interactions


def dense_interaction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of positive interactions: at least five items per user and users per item."""
    return find_k_core(
        read_interactions(spark, data_dir), min_user_items=5, min_item_users=5
    )


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item similarity graph."""
    return find_connected_components(item_cosines(read_interactions(spark, data_dir)))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dense communities of similar items, without merging them over a spurious edge."""
    return detect_communities(item_cosines(read_interactions(spark, data_dir)))


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's stationary probability for a random walk on the similarity graph."""
    return centrality(item_similarities(read_interactions(spark, data_dir)))


def random_walk_related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 other items most often visited by a three-step random walk from each item."""
    return find_related_items(
        item_similarities(read_interactions(spark, data_dir)), steps=3, count=30
    )


_WALK_SCORES = f"""
    WITH one AS (
        SELECT item_id AS a, similar_item_id AS b,
               similarity / sum(similarity) OVER (PARTITION BY item_id) AS p
        FROM ({sql.neighbours()})),
    two AS (SELECT x.a, y.b, sum(x.p * y.p) AS p FROM one x JOIN one y ON x.b = y.a GROUP BY 1, 2),
    three AS (SELECT x.a, y.b, sum(x.p * y.p) FROM two x JOIN one y ON x.b = y.a GROUP BY 1, 2)
    SELECT a AS item_id, b AS related_item_id, min(step) AS hops, sum(p) / 3 AS score
    FROM (SELECT *, 1 AS step FROM one UNION ALL SELECT *, 2 FROM two
          UNION ALL SELECT *, 3 FROM three)
    WHERE a <> b GROUP BY 1, 2"""
RANDOM_WALK_RELATED_ITEMS_SQL = f"""
    SELECT item_id, rank, related_item_id, hops, score
    FROM ({sql.ranked(_WALK_SCORES, "item_id", "round(score, 9) DESC, related_item_id", 30)})"""
