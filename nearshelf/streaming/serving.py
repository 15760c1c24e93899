"""Streaming jobs that serve requests from a saved model and monitor its hit rate.

Both deduplicate in Spark's state store without a watermark, because they accept arbitrarily late
rows. The state has one key per request or like, and the recommended settings keep it in RocksDB.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.time import utc_date
from nearshelf.operators.filters import positive_interactions
from nearshelf.operators.joins import (
    can_prefilter_without_shuffle,
    lookup_join,
    prefilter_by_keys,
)
from nearshelf.operators.serving import answer_requests
from nearshelf.streaming.job import StreamJob, first_sightings


class RequestServingStream(StreamJob):
    """Deduplicate requests and append one response for each from a model's ``user_lists``.

    Requests are stored before the join so that it runs as a batch query: stateful streams disable
    adaptive query execution (AQE), which is needed to split a skewed user's partition.
    """

    source = "rec_requests"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        user_lists: DataFrame,
        count: int = 10,
    ) -> None:
        super().__init__(spark, output_dir)
        self.user_lists, self.count = user_lists, count

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return first_sightings(
            stream_df.select("request_id", "user_id", "basket"), ["request_id"]
        )

    def store(self, batch_df: DataFrame) -> None:
        with self.snapshots.new_version() as pending:
            requests = pending.append("requests", batch_df)
            user_lists = _prefilter_user_lists(requests, self.user_lists)
            pending.append("answers", answer_requests(requests, user_lists, self.count))

    def read(self) -> DataFrame:
        return self.snapshots.read("answers")


class DailyHitCounter(StreamJob):
    """Count distinct likes, likes from served users, and recommendation hits per UTC day.

    Only counts likes that occurred at or after ``since``, when the recommendations were deployed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        user_lists: DataFrame,
        since: datetime,
    ) -> None:
        super().__init__(spark, output_dir)
        self.since = since
        self.listed = user_lists.select(
            "user_id", F.col("entries.item_id").alias("listed")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        likes = positive_interactions(stream_df).filter(
            F.col("occurred_at") >= self.since
        )
        event_date = utc_date("occurred_at").alias("event_date")
        likes = likes.select(event_date, "user_id", "item_id")
        return first_sightings(likes, likes.columns)

    def store(self, batch_df: DataFrame) -> None:
        metrics = {
            "like_count": F.count("*"),
            "served_likes": F.count("listed"),
            "hit_count": F.count_if(F.array_contains("listed", F.col("item_id"))),
        }
        with self.snapshots.new_version() as pending:
            likes = pending.append("likes", batch_df)
            batch_counts = (
                lookup_join(
                    likes,
                    _prefilter_user_lists(likes, self.listed),
                    ["user_id"],
                    "left",
                )
                .groupBy("event_date")
                .agg(*(expr.alias(name) for name, expr in metrics.items()))
            )
            by_date = batch_counts.union(
                pending.previous("days", like=batch_counts)
            ).groupBy("event_date")
            pending.write(
                "days", by_date.agg(*(F.sum(name).alias(name) for name in metrics))
            )

    def read(self) -> DataFrame:
        daily_counts = self.snapshots.read("days")
        return daily_counts.withColumn(
            "hit_rate", F.try_divide("hit_count", "served_likes")
        )


def _prefilter_user_lists(batch_df: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Prefilter ``user_lists`` by a small stored batch's users to avoid shuffling the whole model.

    Large batches get all lists, since prefiltering would shuffle as much as the lookup join.
    """
    users = batch_df.select("user_id")
    return (
        prefilter_by_keys(user_lists, users)
        if can_prefilter_without_shuffle(users)
        else user_lists
    )
