"""Rank the most liked items over sliding windows of days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.time import is_late_arrival, utc_date
from nearshelf.operators.filters import positive_interactions
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.streaming.job import StreamJob


class TrendingItems(StreamJob):
    """Maintain the top ``count`` items by distinct users over windows that slide by one UTC day.

    A row is dropped if it arrives more than ``late_after`` after its own event time. A watermark
    cannot express this: one device clock that runs ahead would make all other rows late.
    Instead, each batch stores its likes by day and recomputes only the windows from its earliest
    like onward. File statistics let Spark skip older files, so the cost does not grow with history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        count: int = 10,
        window_days: int = 7,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output_dir)
        self.count = count
        self.window_days = window_days
        self.late_after = late_after

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_likes = positive_interactions(stream_df).filter(
            ~is_late_arrival(self.late_after)
        )
        return on_time_likes.select(
            utc_date("occurred_at").alias("day"), "item_id", "user_id"
        )

    def store(self, batch_df: DataFrame) -> None:
        with self.snapshots.new_version() as pending:
            new_likes = pending.append(
                "likes", batch_df.distinct(), _repartition_and_deduplicate
            )
            recompute_from = new_likes.agg(
                F.min("day") - (self.window_days - 1)
            ).first()[0]
            likes = pending.previous("likes", like=new_likes).union(new_likes)
            is_affected = F.coalesce(
                F.col("window_start") >= recompute_from, F.lit(False)
            )
            recomputed_df = self._top_items(
                likes.filter(F.col("day") >= recompute_from)
            ).filter(is_affected)
            unchanged_df = pending.previous("top_items", like=recomputed_df).filter(
                ~is_affected
            )
            pending.write("top_items", recomputed_df.union(unchanged_df))

    def read(self) -> DataFrame:
        return self.snapshots.read("top_items")

    def _top_items(self, likes: DataFrame) -> DataFrame:
        window_starts = F.transform(
            F.collect_set(F.unix_date("day")),
            lambda day: F.sequence(day - (self.window_days - 1), day),
        )
        user_counts = (
            likes.groupBy("item_id", "user_id")
            .agg(F.array_distinct(F.flatten(window_starts)).alias("starts"))
            .select("item_id", F.explode("starts").alias("start"))
            .groupBy(F.date_from_unix_date("start").alias("window_start"), "item_id")
            .agg(F.count("*").alias("user_count"))
        )
        order_by = [F.desc("user_count"), "item_id"]
        top_items = top_k_per_key(user_counts, ["window_start"], order_by, self.count)
        return top_items.select("window_start", "rank", "item_id", "user_count")


def _repartition_and_deduplicate(likes: DataFrame) -> DataFrame:
    return likes.repartitionByRange("day", "item_id", "user_id").distinct()
