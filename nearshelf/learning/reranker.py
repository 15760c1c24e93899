"""Rerank recommendations by the predicted probability that the user will like them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.time import age_in
from nearshelf.model import fit
from nearshelf.operators.filters import (
    distinct_positive_pairs,
    positive_interactions,
    split_by_time,
)
from nearshelf.operators.joins import lookup_join
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize

# Non-negative recommendation, item and user features, each transformed with log(1 + x).
FEATURES = (
    "original_rank",
    "positive_score",
    "item_likes",
    "item_recent_likes",
    "item_idle_days",
    "user_likes",
    "user_recent_likes",
    "user_idle_days",
)

_RECENCY_HALF_LIFE_DAYS = 14


def train_reranker(
    interactions: DataFrame,
    as_of: datetime,
    horizon: timedelta = timedelta(days=30),
    params: ModelParams = DEFAULT_PARAMS,
) -> LogisticRegressionModel:
    """Train on recommendations generated at ``as_of - horizon``, labelled by subsequent likes.

    Only rows before ``as_of`` are used. One positive and one negative example with all-zero
    features act as a prior, which keeps the fit well defined when either class is missing.
    """
    history, _ = split_by_time(interactions, as_of)
    _, label_events = split_by_time(history, as_of - horizon)
    labels = distinct_positive_pairs(label_events).withColumn("label", F.lit(1.0))
    examples = build_reranker_features(history, as_of - horizon, params, labels)
    prior = interactions.sparkSession.range(0, 2, 1, 1).select(
        F.lit([0.0] * len(FEATURES)), "id"
    )
    labelled = examples.select("features", F.zeroifnull("label").alias("label"))
    train_df = materialize(labelled.union(prior))
    estimator = LogisticRegression(maxIter=30, regParam=1e-4, tol=1e-4)
    return estimator.fit(train_df.withColumn("features", array_to_vector("features")))


def rerank(candidates: DataFrame, reranker: LogisticRegressionModel) -> DataFrame:
    """Score ``build_reranker_features`` output and assign a new ``rank`` by ``probability``."""
    scored = reranker.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("probability"), "item_id"
    )
    return scored.select("user_id", "item_id", "original_rank", probability).withColumn(
        "rank", F.row_number().over(rank_window)
    )


def build_reranker_features(
    interactions: DataFrame,
    as_of: datetime,
    params: ModelParams = DEFAULT_PARAMS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Build recommendations with ``original_rank`` and ``features`` from rows before ``as_of``.

    If given, ``labels`` supplies a ``label`` per (user, item). It is joined before the features
    are added, while the rows are still narrow.
    """
    history, _ = split_by_time(interactions, as_of)
    candidates = fit(history, params).recommendations.withColumnRenamed(
        "rank", "original_rank"
    )
    label_cols = []
    if labels is not None:
        candidates = candidates.join(labels, ["user_id", "item_id"], "left")
        label_cols = ["label"]
    age_days = age_in(timedelta(days=1), as_of)
    recency_weight = F.pow(F.lit(0.5), age_days / _RECENCY_HALF_LIFE_DAYS)

    def aggregate_activity(entity: str) -> DataFrame:
        return (
            positive_interactions(history)
            .groupBy(f"{entity}_id")
            .agg(
                F.count("*").alias(f"{entity}_likes"),
                F.sum(recency_weight).alias(f"{entity}_recent_likes"),
                F.min(age_days).alias(f"{entity}_idle_days"),
            )
        )

    candidates = lookup_join(
        candidates, aggregate_activity("item"), ["item_id"], "left"
    )
    # Each user has few rows, so a regular join has no skew, and ``rerank`` reuses its shuffle.
    candidates = candidates.join(aggregate_activity("user"), "user_id", "left")
    candidates = candidates.withColumn(
        "positive_score", F.greatest("score", F.lit(0.0))
    )
    features = F.array(*(F.log1p(F.zeroifnull(name)) for name in FEATURES))
    return candidates.select(
        "user_id", "item_id", "original_rank", features.alias("features"), *label_cols
    )
