"""Inverted index from items to their users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.ranking import with_offsets


def item_user_lists(ratings: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return each item's (user_id, score) ``entries``, sorted ascending, in numbered blocks.

    Only an item's last block can be shorter than ``block_size``. Duplicates are shuffled run-length
    encoded and expanded only within their block, so no task has to hold all of a hot item's rows.
    """

    def get_block_index(offset: Column) -> Column:
        return F.floor(offset / block_size)

    start = F.col("offset")
    end = F.col("offset") + F.col("copies")
    block_start = F.col("block") * block_size
    run_length = F.least(end, block_start + block_size) - F.greatest(start, block_start)
    entry = F.struct("user_id", F.col("score").cast("float").alias("score"))
    runs = F.sort_array(
        F.collect_list(F.struct(entry.alias("entry"), run_length.alias("length")))
    )
    entries = F.transform(
        runs, lambda run: F.array_repeat(run["entry"], run["length"].cast("int"))
    )
    postings = ratings.select("item_id", "user_id", "score", "copies")
    return (
        with_offsets(postings, ["item_id"], ["user_id", "score"], size=F.col("copies"))
        .withColumn(
            "block",
            F.explode(F.sequence(get_block_index(start), get_block_index(end - 1))),
        )
        .groupBy("item_id", (F.col("block") + 1).cast("int").alias("block_no"))
        .agg(F.flatten(entries).alias("entries"))
    )
