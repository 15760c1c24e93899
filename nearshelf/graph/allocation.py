"""Offer allocation by greedy matching with per-user and per-item capacity constraints."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.joins import broadcast_if_small, lookup_join
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.operators.recommend import top_k_items
from nearshelf.sources.scratch import materialize_table, scratch_folder, write_table

# Maximum number of top pending offers processed sequentially by a single task in each round.
OFFERS_IN_SEQUENCE = 200_000

_OFFER_COLUMNS = ["user_id", "item_id", "score"]
_CAPACITY_COLUMNS = {"user_id": "user_room", "item_id": "item_room"}


def allocate_offers(candidates: DataFrame, per_user: int, per_item: int) -> DataFrame:
    """Greedily allocate positive candidates by descending score, within user and item capacities.

    Ties are broken by ascending user id, then item id. Returns ``user_id``, ``rank``, ``item_id``
    and ``score``, matching a sequential pass in this order. Rounds repeat until no offer is
    pending. Each accepts, in parallel, offers ranked within the remaining capacity of both their
    user and item. It also processes a bounded number of top offers sequentially to resolve long
    dependency chains.
    """
    if min(per_user, per_item) < 1:
        raise ValueError(
            f"Both limits must be at least 1, got {per_user} and {per_item}"
        )
    limits = {"user_id": per_user, "item_id": per_item}
    offers = candidates.filter(F.col("score") > 0).select(*_OFFER_COLUMNS)
    pending = offers.withColumns(
        {_CAPACITY_COLUMNS[key]: F.lit(limit) for key, limit in limits.items()}
    )
    scratch_dir = scratch_folder(candidates.sparkSession, "offers")
    round_num = 0
    while not (pending := materialize_table(pending)).isEmpty():
        round_num += 1
        accepted = write_table(
            _get_guaranteed_offers(pending, limits), f"{scratch_dir}/round-{round_num}"
        )
        pending = _get_remaining_offers(pending, accepted)
    reader = candidates.sparkSession.read.schema(offers.schema)
    return top_k_items(reader.parquet(scratch_dir, recursiveFileLookup=True), per_user)


def _get_guaranteed_offers(offers: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Return offers a sequential greedy pass is guaranteed to accept, including the top offer."""
    sort_order = [F.desc("score"), "user_id", "item_id"]
    top_per_user, top_per_item = (
        top_k_per_key(offers, [key], sort_order, limit).filter(
            F.col("rank") <= F.col(_CAPACITY_COLUMNS[key])
        )
        for key, limit in limits.items()
    )
    top_offers = (
        _get_top_offers(offers, OFFERS_IN_SEQUENCE)
        .orderBy(*sort_order)
        .limit(OFFERS_IN_SEQUENCE)
    )
    top_offers = top_offers.coalesce(1).sortWithinPartitions(*sort_order)
    greedy_matches = top_offers.mapInArrow(_allocate_greedily, offers.schema).select(
        *_OFFER_COLUMNS
    )
    return (
        top_per_user.join(top_per_item, list(limits), "semi")
        .select(*_OFFER_COLUMNS)
        .union(greedy_matches)
        .distinct()
    )


def _get_top_offers(offers: DataFrame, count: int) -> DataFrame:
    """Return roughly the top ``count`` offers (at least one) using an approximate score threshold.

    With ``limit`` alone, every task would shuffle ``count`` offers to a single partition.
    """
    total = offers.count()
    if total <= count:
        return offers
    threshold = F.least(F.percentile_approx("score", 1 - count / total), F.max("score"))
    return offers.filter(F.col("score") >= offers.agg(threshold).first()[0])


def _allocate_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    user_counts, item_counts = Counter(), Counter()
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in (*_CAPACITY_COLUMNS, *_CAPACITY_COLUMNS.values())
        )
        accepted_mask = []
        for user, item, user_capacity, item_capacity in zip(*columns):
            accepted_mask.append(
                user_counts[user] < user_capacity and item_counts[item] < item_capacity
            )
            user_counts[user] += accepted_mask[-1]
            item_counts[item] += accepted_mask[-1]
        yield batch.filter(accepted_mask)


def _get_remaining_offers(offers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Update capacities and return the pending offers whose user and item still have capacity."""

    def deduct_capacity(df: DataFrame, key: str, usage: DataFrame) -> DataFrame:
        capacity_col = _CAPACITY_COLUMNS[key]
        df = lookup_join(df, usage, [key], "left")
        df = df.withColumn(
            capacity_col, F.col(capacity_col) - F.zeroifnull("count")
        ).drop("count")
        return df.filter(F.col(capacity_col) > 0)

    accepted_items = F.collect_list("item_id").alias("taken")
    user_usage = accepted.groupBy("user_id").agg(
        F.count("*").alias("count"), accepted_items
    )
    offers = deduct_capacity(
        offers, "user_id", broadcast_if_small(user_usage, 2 + F.col("count"))
    )
    is_accepted = F.coalesce(F.array_contains("taken", F.col("item_id")), F.lit(False))
    item_usage = broadcast_if_small(accepted.groupBy("item_id").count())
    return deduct_capacity(
        offers.filter(~is_accepted).drop("taken"), "item_id", item_usage
    )
