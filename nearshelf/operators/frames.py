"""DataFrame helpers for assembling reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_group_keys(df: DataFrame, key: str, values: Sequence[int | str]) -> DataFrame:
    """Append a null-padded row for each of ``values`` so that all appear when grouping by ``key``."""
    key_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return union_all([df, key_rows])
