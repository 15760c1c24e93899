"""Tests that texts reach Python workers intact, in Arrow batches of bounded size."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F

from nearshelf.llm.texts import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, annotate

TEXT_BYTES = 2**20


def batch_sizes(spark):
    """Return the text size and batch size in bytes for each of 24 long texts in one partition."""

    def compute_sizes(texts):
        text_sizes = pc.binary_length(texts).to_numpy()
        yield {"own": text_sizes, "batch": np.full(len(text_sizes), text_sizes.sum())}

    df = spark.range(24, numPartitions=1)
    text_col = F.lpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    return annotate(df, text_col, "own bigint, batch bigint", compute_sizes).collect()


def test_batch_size_is_bounded_for_long_texts(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    rows = batch_sizes(spark)
    assert [row.own for row in rows] == [TEXT_BYTES] * 24
    assert max(row.batch for row in rows) <= BATCH_BYTES + TEXT_BYTES


def test_respects_session_batch_limit_without_truncating_texts(spark, set_conf):
    set_conf({BATCH_BYTES_CONFIG_KEY: "1k"})
    assert [(row.own, row.batch) for row in batch_sizes(spark)] == [
        (TEXT_BYTES, TEXT_BYTES)
    ] * 24
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1k"
