"""Top-k ranking, normalization and cumulative offsets within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.operators.joins import lookup_join
from nearshelf.sources.scratch import materialize

_PARTIAL_TOP_K_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Tied rows get distinct ranks. Each input partition is limited to ``k`` rows per key before
    the shuffle by key, so no task receives a hot key in full. Spark applies this partial limit
    automatically up to a configured ``k``; above that threshold it is applied explicitly.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        return input_df.withColumn("_place", row_number).filter(F.col("_place") <= k)

    if k > int(df.sparkSession.conf.get(_PARTIAL_TOP_K_LIMIT)):
        df = limit_per_group(
            df.withColumn("_part", F.spark_partition_id()), [*keys, "_part"]
        )
    return (
        limit_per_group(df, keys)
        .withColumn(rank_col, F.col("_place"))
        .drop("_place", "_part")
    )


def normalize_by_max(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str = "weight",
    output_col: str = "scaled_weight",
) -> DataFrame:
    """Add ``output_col``: each weight divided by its key's maximum, or null if that is 0."""
    max_weights = df.groupBy(*keys).agg(F.max(weight_col).alias("_largest"))
    return (
        lookup_join(df, max_weights, keys, "left")
        .withColumn(output_col, F.try_divide(weight_col, "_largest"))
        .drop("_largest")
    )


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate the rows of one top-k list into an array of ``value``, ordered by ``rank``."""
    entry = F.named_struct(F.lit("rank"), "rank", F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]


def to_nested(
    ranked: DataFrame, key_col: str, item_col: str, weight_col: str
) -> DataFrame:
    """Nest a top-k table into one row per key, with rank-ordered (item_id, weight) ``entries``."""
    entry = F.struct(
        F.col(item_col).alias("item_id"), F.col(weight_col).alias("weight")
    )
    return ranked.groupBy(key_col).agg(collect_in_rank_order(entry).alias("entries"))


def from_nested(
    nested: DataFrame, key_col: str, item_col: str, weight_col: str
) -> DataFrame:
    """Invert ``to_nested`` by exploding to one row per entry, with its ``rank``."""
    return nested.select(
        key_col, F.posexplode("entries").alias("place", "entry")
    ).select(
        key_col,
        (F.col("place") + 1).alias("rank"),
        F.col("entry.item_id").alias(item_col),
        F.col("entry.weight").alias(weight_col),
    )


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: Column | None = None,
    offset: str = "offset",
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``size`` (1 by default) per key, in ``order``.

    The rows are range-partitioned, so a large key spans many partitions. Each partition is summed
    independently, and only one total per partition and key is propagated to later partitions.
    ``keys`` may be empty, which numbers the whole table from 0.
    """
    size = F.lit(1) if size is None else size
    partitioned = materialize(df.repartitionByRange(*keys, *order))
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    group_keys = [*keys, "_range"]
    totals = partitioned.groupBy(*group_keys).agg(F.sum(size).alias("total"))
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(
            partitioned, _compute_partition_offsets(totals, keys), group_keys, "left"
        )
        .withColumn(
            offset, F.coalesce("_carried", F.lit(0)) + F.sum(size).over(window) - size
        )
        .drop("_range", "_carried")
    )


def _compute_partition_offsets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``total`` over the preceding partitions, for each partition of a multi-partition key."""
    partition_totals = F.sort_array(F.collect_list(F.struct("_range", "total")))
    zero = F.lit(0).cast("bigint")

    def compute_offset(entry: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice("totals", 1, index), zero, lambda acc, x: acc + x
        )
        return F.struct(entry["_range"].alias("_range"), prefix_sum.alias("_carried"))

    return (
        totals.groupBy(*keys)
        .agg(
            partition_totals.alias("ranges"), partition_totals["total"].alias("totals")
        )
        .filter(F.size("ranges") > 1)
        .select(*keys, F.inline(F.transform("ranges", compute_offset)))
    )
