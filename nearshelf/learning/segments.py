"""Segment users by clustering on the categories of the items they like."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.joins import lookup_join, spread
from nearshelf.sources.scratch import materialize


def cluster_users_by_category(
    likes: DataFrame, catalog: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Assign each user who likes a categorised item to one of ``count`` k-means segments.

    Returns ``user_id``, ``item_count`` and ``segment``. A user's feature vector holds their
    L1-normalized category counts. ``likes`` must contain distinct (user, item) pairs and a
    bounded number of rows per user.
    """
    categories = catalog.select("item_id", "category").dropna()
    users = materialize(
        spread(lookup_join(likes, categories, ["item_id"]), "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("item_count"),
            F.collect_list("category").alias("categories"),
        )
        .sortWithinPartitions("user_id")
    )
    if users.isEmpty():
        return users.select("user_id", "item_count", F.lit(0).alias("segment"))

    num_categories = categories.select("category").distinct().count()
    vectorizer = CountVectorizer(
        inputCol="categories", outputCol="counts", vocabSize=num_categories
    )
    vectorized = vectorizer.fit(users).transform(users)
    features = Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(
        vectorized
    )
    model = KMeans(
        k=count, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features)
    return model.transform(features).select("user_id", "item_count", "segment")
