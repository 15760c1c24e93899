"""Join and shuffle helpers that keep partitions balanced under key skew."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.sources.scratch import materialize

# Target rows per task, small enough to keep the aggregation hash table fast to probe.
ROWS_PER_TASK = 300_000
# Cap on the size-based partition count. Set spark.sql.shuffle.partitions to go higher.
MAX_TASKS_BY_SIZE = 2_000

MAX_BROADCAST_BYTES = 64 * 2**20
# Size of one numeric value and the per-row overhead in a broadcast hash table.
_VALUE_BYTES, _ROW_BYTES = 8, 64

# Maximum number of keys in the hash prefilter, and the number of slots allocated per key.
MAX_MAPPED_KEYS = 16_000
_SLOTS_PER_KEY = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, with a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime and otherwise
    splits skewed partitions across tasks. This requires that both sides come directly from a
    shuffle and that no downstream step relies on their partitioning, which an adjacent aggregation
    on the same keys would violate. Null-safe equality hashes on derived keys, which gives the join
    its own shuffles. Null keys still never match.

    ``how`` is 'inner', 'left', 'semi' or 'anti'.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    keys_not_null = reduce(operator.and_, (F.col(key).isNotNull() for key in keys))
    lookup_df = lookup_df.filter(keys_not_null).withColumnsRenamed(key_aliases)
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, condition, how).drop(*key_aliases.values())


def lookup_pair_items(
    pairs: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``item_a`` and ``item_b`` in ``items``, suffixing its columns with _a and _b."""
    for side in "ab":
        renamed = items.toDF(
            *(f"{name.removesuffix('_id')}_{side}" for name in items.columns)
        )
        pairs = lookup_join(pairs, renamed, [f"item_{side}"], how)
    return pairs


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if its estimated size fits the limit.

    AQE makes the same decision only after the other side of the join has been shuffled.
    No hint is added if the table is too large or the session has disabled broadcast joins.
    ``values_per_row`` is required for tables with array columns.
    """
    return F.broadcast(df) if is_broadcastable(df, values_per_row) else df


def is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Return whether ``broadcast_if_small`` would add a broadcast hint to ``df``."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    value_count = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    estimated_bytes = (
        df.agg(F.sum(value_count * _VALUE_BYTES + _ROW_BYTES)).first()[0] or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, and possibly all rows of a few false positives.

    A small key set becomes a bounded hash filter applied during the scan, so ``df`` is not
    shuffled. A larger one is semi-joined, using a broadcast if it is small enough.
    """
    keys = keys_df.columns
    key_hash = F.xxhash64(*(F.col(key).cast("bigint") for key in keys))
    hashes = (
        keys_df.select(key_hash)
        .distinct()
        .limit(MAX_MAPPED_KEYS + 1)
        .toArrow()[0]
        .to_numpy()
    )
    if len(hashes) > MAX_MAPPED_KEYS:
        return lookup_join(
            df, broadcast_if_small(materialize(keys_df.distinct())), keys, "semi"
        )
    slots = np.zeros(_SLOTS_PER_KEY * len(hashes) + 1, np.uint8)
    slots[hashes % len(slots)] = 1
    slot = F.pmod(key_hash, F.lit(len(slots))).cast("int")
    return df.filter(F.substring(F.lit(slots.tobytes()), slot + 1, 1) == b"\x01")


def can_prefilter_without_shuffle(keys_df: DataFrame) -> bool:
    """Return whether ``prefilter_by_keys`` is guaranteed shuffle-free for these materialized keys."""
    return keys_df.count() <= MAX_MAPPED_KEYS or is_broadcastable(keys_df)


def spread(df: DataFrame, *keys: Column | str, grows_to: float = 0) -> DataFrame:
    """Repartition by ``keys`` before a step that expands the data to about ``grows_to`` rows.

    AQE would size the partitions by their bytes before the expansion. Instead, use at least
    ``spark.sql.shuffle.partitions`` partitions, and more if the expected output requires it.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_by_size = min(int(grows_to / ROWS_PER_TASK), MAX_TASKS_BY_SIZE)
    return df.repartition(
        max(
            shuffle_partitions,
            partitions_by_size - partitions_by_size % shuffle_partitions,
        ),
        *keys,
    )
