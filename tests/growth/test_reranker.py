"""Test that recommendations are not shuffled again after their features are built."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nearshelf.learning.reranker import FEATURES, build_reranker_features, rerank
from nearshelf.plans.shop import APRIL_START
from tests.support.frames import make_df
from tests.support.logs import make_clustered_log
from tests.support.shuffles import measuring_shuffles


def test_reranking_adds_no_shuffle(spark):
    features = array_to_vector(
        F.array_repeat(F.col("label").cast("double"), len(FEATURES))
    )
    train_df = spark.range(0, 2, 1, 1).toDF("label").withColumn("features", features)
    reranker = LogisticRegression(maxIter=1).fit(train_df)
    log = make_df(spark, make_clustered_log(10)).withColumn(
        "occurred_at", F.lit(APRIL_START - timedelta(days=1))
    )
    features_df = build_reranker_features(log, APRIL_START)
    with measuring_shuffles(spark) as baseline_metrics:
        num_rows = features_df.toArrow().num_rows
    with measuring_shuffles(spark) as rerank_metrics:
        assert rerank(features_df, reranker).toArrow().num_rows == num_rows
    assert rerank_metrics.rows < baseline_metrics.rows + num_rows / 2
