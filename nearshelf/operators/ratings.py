"""Materialize the ratings of active users with a single compressed shuffle of the log.

Rows are partitioned by user, then merged and counted within each task. Users with very many rows
in one input batch are *salted* across tasks instead, and only these users need a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.functions.numeric import salt_bucket_id
from nearshelf.operators.filters import active_ratings, to_unmerged_ratings
from nearshelf.operators.parcels import (
    MIN_ENTRIES_PER_TASK,
    PayloadSpec,
    BlocksByPayload,
    shuffle_and_process_in_batches,
    pack_rows,
    sum_columns,
)
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize_table

# Users with more distinct rows than this in one input batch are salted.
MAX_ROWS_KEPT_TOGETHER = 2_000
# Number of user hash buckets per shuffle partition.
_SHARES_PER_PARTITION = 16


def materialize_ratings(
    interactions: DataFrame,
    params: ModelParams = DEFAULT_PARAMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``active_ratings`` as a table, reading ``interactions`` only once."""
    if by:
        return materialize_table(active_ratings(interactions, params, by))
    unmerged = to_unmerged_ratings(interactions)
    skew_threshold = MAX_ROWS_KEPT_TOGETHER
    payload = PayloadSpec(
        "ratings",
        to_arrow_schema(unmerged.schema).append(pa.field("scattered", pa.bool_())),
    )

    def salt_and_pack(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table, starts, sizes = _merge_duplicates_by_user(table)
        is_salted = np.repeat(sizes > skew_threshold, sizes)
        bucket_ids = np.where(is_salted, table["elsewhere"], table["home"])
        # Always send one row to the user's unsalted bucket, to signal that other rows were salted.
        bucket_ids[starts] = table["home"].to_numpy()[starts]
        return payload.pack(table.append_column("scattered", [is_salted]), bucket_ids)

    def merge_and_filter(received: BlocksByPayload) -> list[pa.RecordBatch]:
        table, starts, sizes = _merge_duplicates_by_user(payload.unpack(received))
        is_salted = np.logical_or.reduceat(table["scattered"].to_numpy(), starts)
        positive_counts = np.add.reduceat(
            np.where(table["score"].to_numpy() > 0, table["copies"], 0), starts
        )
        is_active = (positive_counts >= params.min_user_prefs) & (
            positive_counts <= params.max_user_prefs
        )
        user_size = pa.array(np.repeat(sizes, sizes), mask=np.repeat(is_salted, sizes))
        table = table.drop_columns("scattered").append_column("user_size", user_size)
        return table.filter(np.repeat(is_salted | is_active, sizes)).to_batches(
            MIN_ENTRIES_PER_TASK
        )

    num_buckets = _SHARES_PER_PARTITION * int(
        unmerged.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_cols = {
        "home": salt_bucket_id(num_buckets, "user_id"),
        "elsewhere": salt_bucket_id(num_buckets, "item_id", "score"),
    }
    schema = ", ".join([*map(" ".join, unmerged.dtypes), "user_size bigint"])
    first_pass = shuffle_and_process_in_batches(
        pack_rows(unmerged.withColumns(bucket_cols), salt_and_pack),
        merge_and_filter,
        schema,
    )
    first_pass = materialize_table(
        first_pass.withMetadata("copies", unmerged.schema["copies"].metadata)
    )
    salted_ratings = first_pass.where(F.col("user_size").isNull())
    if salted_ratings.isEmpty():
        return first_pass
    second_pass = materialize_table(
        active_ratings(salted_ratings.drop("user_size"), params)
    )
    return first_pass.dropna(subset=["user_size"]).unionByName(second_pass)


def _merge_duplicates_by_user(
    table: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Merge duplicate rows and sort by user; also return each user's start offset and row count."""
    table = sum_columns(table, "copies").combine_chunks().sort_by("user_id")
    _, starts, sizes = np.unique(
        table["user_id"].to_numpy(), return_index=True, return_counts=True
    )
    return table, starts, sizes
