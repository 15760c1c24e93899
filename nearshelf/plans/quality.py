"""Data quality checks, profiling and aggregations for the interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators import preferences, quality, reach
from nearshelf.operators.lookalikes import lookalike_users
from nearshelf.params import DEFAULT_PARAMS
from nearshelf.plans import definitions as sql
from nearshelf.plans.shop import ESTABLISHED_ITEM_PARAMS, read_interactions
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table

_FLAGGED_ROWS = """
    SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AS has_ids,
           has_ids AND coalesce(isfinite(score), FALSE) AS usable
    FROM interactions"""


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late, unmatched and duplicate interactions per arrival date."""
    return quality.daily_quality(
        read_interactions(spark, data_dir),
        read_table(spark, data_dir, "item_catalog"),
        read_table(spark, data_dir, "user_accounts"),
    )


INTERACTION_QUALITY_REPORT_SQL = f"""
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS row_count,
        count(*) FILTER (NOT has_ids) AS null_id_rows,
        count(*) FILTER (has_ids AND NOT usable) AS bad_score_rows,
        count(*) FILTER (usable) AS usable_rows,
        count(*) FILTER (usable AND score > 0) AS positive_rows,
        count(*) FILTER (usable AND arrived_at > occurred_at + INTERVAL 24 HOURS) AS late_rows,
        count(*) FILTER (usable AND item_id NOT IN (SELECT item_id FROM item_catalog))
            AS unknown_item_rows,
        count(*) FILTER (usable AND user_id NOT IN (SELECT user_id FROM user_accounts))
            AS unknown_user_rows,
        count(*) FILTER (usable AND delivery > 1) AS resent_rows
    FROM (SELECT *, row_number() OVER (
              PARTITION BY user_id, item_id, score, occurred_at ORDER BY arrived_at) AS delivery
          FROM ({_FLAGGED_ROWS}))
    GROUP BY 1"""


def filter_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and items removed by each model filter."""
    return quality.filter_funnel(
        read_interactions(spark, data_dir), ESTABLISHED_ITEM_PARAMS
    )


FILTER_FUNNEL_REPORT_SQL = f"""
    WITH judged AS (
        SELECT user_id, item_id,
            count(*) FILTER (usable AND score > 0) OVER (PARTITION BY user_id) AS positive_rows,
            count(*) FILTER (usable) OVER (PARTITION BY item_id) AS item_rows,
            CASE WHEN NOT usable THEN 'unusable' WHEN positive_rows < 2 THEN 'user_too_new'
                 WHEN positive_rows > 500 THEN 'user_too_active'
                 WHEN item_rows < 5 THEN 'item_too_rare' ELSE 'eligible' END AS outcome
        FROM ({_FLAGGED_ROWS}))
    SELECT outcome, count(item_rows) AS row_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT item_id) AS item_count
    FROM (SELECT unnest({list(quality.OUTCOMES)}) AS outcome) LEFT JOIN judged USING (outcome)
    GROUP BY 1"""


def pair_cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 active users by item pair count, with their cumulative share of pairs."""
    return quality.top_users_by_pair_count(
        read_interactions(spark, data_dir), 100, DEFAULT_PARAMS
    )


PAIR_COST_BY_USER_SQL = f"""
    SELECT (row_number() OVER costliest)::INT AS rank, *,
           sum(pair_count) OVER costliest / sum(pair_count) OVER () AS running_share
    FROM (SELECT user_id, count(*) FILTER (score > 0) AS positive_rows,
                 count(DISTINCT item_id) AS item_count,
                 item_count * (item_count - 1) // 2 AS pair_count
          FROM ({sql.eligible()}) GROUP BY 1 HAVING pair_count > 0)
    WINDOW costliest AS (ORDER BY pair_count DESC, user_id) QUALIFY rank <= 100"""


def collapse_repeated_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interactions to one row per user-item pair and return the materialized table."""
    aggregated = preferences.aggregate_interactions(read_interactions(spark, data_dir))
    return materialize_table(aggregated)


COLLAPSE_REPEATED_INTERACTIONS_SQL = f"""
    SELECT user_id, item_id, count(*) AS event_count, round(sum(score), 9) AS score_sum,
           max(score)::FLOAT AS score_max,
           first(score ORDER BY occurred_at DESC NULLS LAST, score DESC)::FLOAT AS latest_score
    FROM (SELECT DISTINCT user_id, item_id, score, occurred_at FROM ({sql.USABLE_ROWS})) GROUP BY 1, 2"""


def sample_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 50 items per user to limit pair generation without dropping users."""
    return preferences.sample_items_per_user(read_interactions(spark, data_dir), 50)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of interaction counts per user and per item, for tuning model thresholds."""
    return quality.activity_quantiles(read_interactions(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per item and month, then estimate distinct users from the sketches."""
    sketches = reach.build_monthly_sketches(read_interactions(spark, data_dir))
    return reach.estimate_reach(materialize_table(sketches))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with at least 20 liked items and a Jaccard similarity of at least 0.8."""
    return lookalike_users(
        read_interactions(spark, data_dir), min_items=20, min_jaccard=0.8
    )
