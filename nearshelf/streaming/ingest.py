"""Streaming ingestion of raw feedback: text lines and preference changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.functions.time import utc_date
from nearshelf.jobs.preferences import PreferenceTable
from nearshelf.sources.scratch import materialize
from nearshelf.sources.text import bad_lines, good_lines, parse_lines
from nearshelf.streaming.job import StreamJob


class TextIngest(StreamJob):
    """Parse incoming lines, appending valid ones to a typed table and quarantining the rest."""

    source = "interaction_lines"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df).withColumn("arrival_date", utc_date("arrived_at"))

    def store(self, batch_df: DataFrame) -> None:
        parsed_df = materialize(batch_df)
        valid_df = good_lines(parsed_df).select(
            "line_id", "arrival_date", "user_id", "item_id", "score"
        )
        invalid_df = bad_lines(parsed_df).select(
            "file_name", "line_id", "line", "problem"
        )
        with self.snapshots.new_version() as pending:
            pending.append("interactions", valid_df)
            pending.append("quarantine", invalid_df)

    def read(self) -> DataFrame:
        return self.snapshots.read("interactions")

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines with their ``file_name``, ``line_id`` and ``problem``."""
        return self.snapshots.read("quarantine")


class PreferenceUpsertStream(StreamJob):
    """Merge a stream of possibly out-of-order upserts and deletes into a ``PreferenceTable``."""

    source = "preference_changes"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = PreferenceTable(spark, output_dir)

    def store(self, batch_df: DataFrame) -> None:
        self.table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
