"""Backfill the item neighbour table, partitioned by calendar month."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.time import utc_month
from nearshelf.operators.similarity import item_similarities
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.session import run_concurrently
from nearshelf.sources import files
from nearshelf.sources.scratch import materialize_table, write_table

logger = logging.getLogger(__name__)

_SCHEMA = "month_start date, item_id bigint, rank int, similar_item_id bigint, similarity double"


def backfill_months(
    interactions: DataFrame,
    base_path: str,
    params: ModelParams = DEFAULT_PARAMS,
    redo: Collection[date] = (),
) -> list[str]:
    """Fit each UTC month of ``occurred_at`` separately into ``<base_path>/month_start=<date>``.

    Completed partitions are skipped unless their start date is in ``redo``, so a restart resumes
    where the last run stopped. The input is scanned twice regardless of the number of months.
    Returns the start dates of the written partitions as strings, because device timestamps can
    contain arbitrary years.
    """
    spark = interactions.sparkSession

    def get_partition_path(month: str) -> str:
        return f"{base_path}/month_start={month}"

    def write_partition(month: str) -> None:
        month_interactions = by_month.filter(F.col("month") == month)
        write_table(
            item_similarities(month_interactions, params), get_partition_path(month)
        )
        logger.info("Wrote %s", get_partition_path(month))

    if any(month.day != 1 for month in redo):
        raise ValueError("A month to redo is named by its first day")
    month_col = utc_month("occurred_at").cast("string").alias("month")
    with_month = interactions.select("user_id", "item_id", "score", month_col)
    months = with_month.agg(F.collect_set("month")).first()[0]
    incomplete = {
        month
        for month in months
        if not files.is_complete(spark, get_partition_path(month))
    }
    pending = sorted(incomplete.union(month.isoformat() for month in redo))
    logger.info("%d months have rows, %d are to be built", len(months), len(pending))
    if pending:
        by_month = materialize_table(
            with_month.filter(F.col("month").isin(pending)), ["month"]
        )
        run_concurrently(spark, *(partial(write_partition, month) for month in pending))
    return pending


def read_months(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the neighbour lists from all completed partitions, including ``month_start``."""
    partition_paths = (
        f"{base_path}/{name}" for name in files.list_names(spark, base_path)
    )
    completed_paths = [
        path for path in partition_paths if files.is_complete(spark, path)
    ]
    neighbours = (
        spark.read.schema(_SCHEMA)
        .option("basePath", base_path)
        .parquet(*completed_paths)
    )
    return neighbours.select(
        "month_start", "item_id", "rank", "similar_item_id", "similarity"
    )
