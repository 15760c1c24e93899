"""Random walks along the neighbour lists: where they lead soon, and in the long run."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9, round9_numpy
from nearshelf.operators.joins import lookup_join, spread
from nearshelf.operators.parcels import Reducer, nest_by_key
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.operators.shared_lists import (
    explode_arrays,
    reduce_with_lists,
    with_neighbourhoods,
)
from nearshelf.operators.weighted_lists import local_top_k_items
from nearshelf.sources.scratch import materialize, materialize_table

logger = logging.getLogger(__name__)

_STEPS_PER_CHECK = 5

_VISIT_COLUMNS = ["related_item_id", "hops", "visits"]


def transitions(neighbours: DataFrame) -> DataFrame:
    """Per item and neighbour, the ``chance`` of that step: its share of the list's similarity."""
    total = F.sum("similarity").over(Window.partitionBy("item_id"))
    chance = F.col("similarity") / total
    return neighbours.select("item_id", "similar_item_id", chance.alias("chance"))


def find_related_items(neighbours: DataFrame, steps: int, count: int) -> DataFrame:
    """Each item's ``count`` other items that a walk of up to ``steps`` most likely visits.

    ``score`` is the mean of the exact chances of being there after each step, and ``hops`` the
    fewest steps needed. A start reaches at most (list length)**steps items, so its visits can
    travel as one packed row and be summed in one task.
    """
    first_steps = with_neighbourhoods(
        transitions(neighbours), "item_id", "similar_item_id"
    )
    visits = first_steps.select(
        "item_id",
        F.col("similar_item_id").alias("related_item_id"),
        F.lit(1).alias("hops"),
        F.col("chance").alias("visits"),
    )
    if steps < 2:
        scores = visits.filter(F.col("item_id") != F.col("related_item_id")).withColumn(
            "score", F.col("visits") / steps
        )
        order = [round9("score").desc(), "related_item_id"]
        ranked = top_k_per_key(scores, ["item_id"], order, count)
        return ranked.select("item_id", "rank", "related_item_id", "hops", "score")
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")

    def packed(rows: pa.Table) -> pa.Table:
        return nest_by_key(
            rows.combine_chunks().sort_by("item_id"), "item_id", "entries"
        )

    def best(rows: pa.Table) -> pa.Table:
        rows = rows.filter(pc.not_equal(rows["item_id"], rows["related_item_id"]))
        score = pc.divide(rows["visits"], steps)
        rounded = pa.array(
            round9_numpy(score.to_numpy()), mask=score.is_null().to_numpy()
        )
        columns = [
            rows["item_id"],
            rows["related_item_id"],
            rows["hops"],
            score,
            rounded,
        ]
        scored = pa.table(
            columns, names=["user_id", "item_id", "hops", "exact", "score"]
        )
        ranked = local_top_k_items(scored, count).drop_columns("score")
        return ranked.rename_columns(
            ["item_id", "rank", "related_item_id", "hops", "score"]
        )

    item, related, *_ = map(" ".join, visits.dtypes)
    walks = materialize(
        visits.groupBy("item_id").agg(F.collect_list(F.struct(*_VISIT_COLUMNS)))
    )
    walks = walks.toDF("item_id", "entries")
    longest = walks.agg(F.max(F.size("entries"))).first()[0] or 0
    for _ in range(steps - 2):
        schema = f"{item}, entries array<struct<{related}, hops int, visits double>>"
        walks = materialize_table(
            _prepend_step(first_steps, longest, walks, packed, schema)
        )
    schema = f"{item}, rank int, {related}, hops int, score double"
    return _prepend_step(first_steps, longest, walks, best, schema)


def _prepend_step(
    first_steps: DataFrame, longest: int, walks: DataFrame, finish: Reducer, schema: str
) -> DataFrame:
    """``finish`` the visits of walks one step longer: a step to a neighbour, then its ``walks``."""

    def summed(paths: pa.Table) -> pa.Table:
        onward = explode_arrays(paths.drop_columns("similar_item_id"), _VISIT_COLUMNS)
        further = [
            onward["hops"].to_numpy() + 1,
            pc.multiply(onward["chance"], onward["visits"]),
        ]
        neighbour = paths["similar_item_id"].cast(onward["related_item_id"].type)
        parts = (
            [
                paths["item_id"],
                neighbour,
                np.ones(len(paths), np.int32),
                paths["chance"],
            ],
            [onward["item_id"], onward["related_item_id"], *further],
        )
        visits = pa.concat_tables(
            pa.table(part, names=["item_id", *_VISIT_COLUMNS]) for part in parts
        )
        pairs = visits.group_by(["item_id", "related_item_id"], use_threads=False)
        sums = pairs.aggregate([("hops", "min"), ("visits", "sum")])
        return finish(sums.rename_columns({"hops_min": "hops", "visits_sum": "visits"}))

    arrays = (F.col("entries")[name].alias(name) for name in _VISIT_COLUMNS)
    lists = walks.select(F.col("item_id").alias("similar_item_id"), *arrays)
    entries = longest * (walks.agg(F.sum(F.size("entries"))).first()[0] or 0)
    return reduce_with_lists(
        first_steps, "item_id", lists, entries, summed, schema, near="neighbourhood"
    )


def centrality(
    neighbours: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Per item with neighbours, its ``in_degree`` and its PageRank ``centrality`` of mean 1.

    The iteration ends when no value moves by more than the relative ``tolerance``. Neighbour
    lists are nearly mutual, which lets a momentum term (second-order Richardson iteration) cut
    the steps to a third. If a graph converges more slowly with it than plain power iteration
    is guaranteed to, the momentum is dropped.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    step = F.struct(F.col("similar_item_id").alias("target"), "chance")
    lists = materialize(
        transitions(neighbours)
        .groupBy("item_id")
        .agg(F.collect_list(step).alias("steps"))
    )
    # Cached in the layout that every step ends in, the lists are not shuffled or sorted again.
    placed = spread(lists, "item_id").sortWithinPartitions("item_id").persist()
    try:
        state = _run_power_iteration(placed, damping, tolerance)
    finally:
        placed.unpersist()
    in_degrees = (
        lists.select(F.explode("steps.target").alias("item_id"))
        .groupBy("item_id")
        .count()
    )
    return state.join(in_degrees, "item_id", "left").select(
        "item_id", F.zeroifnull("count").alias("in_degree"), "centrality"
    )


def _run_power_iteration(
    lists: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    state = lists.select(
        "item_id", F.lit(1.0).alias("centrality"), F.lit(1.0).alias("previous")
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    move = F.abs(F.col("centrality") - F.col("previous"))
    largest_move = total_move = math.inf
    while largest_move is not None and largest_move > tolerance:
        for _ in range(_STEPS_PER_CHECK):
            state = _propagate_scores(state, lists, damping, momentum)
        state = materialize_table(state)
        guaranteed = total_move * damping**_STEPS_PER_CHECK
        largest_move, total_move = state.agg(
            F.max(move / F.abs("centrality")), F.sum(move)
        ).first()
        logger.info("Largest relative move of a centrality: %s", largest_move)
        if total_move is not None and total_move > guaranteed:
            momentum = 0.0
    return state


def _propagate_scores(
    state: DataFrame, lists: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """One iteration in one shuffle: each item sends shares onward, and its value to itself."""
    to_itself = F.struct(F.col("item_id").alias("target"), F.lit(0.0).alias("chance"))
    is_own = F.col("target") == F.col("item_id")
    own = {
        name: F.max(F.when(is_own, F.col(name))) for name in ("centrality", "previous")
    }
    plain = (1 - damping) + damping * F.sum(F.col("centrality") * F.col("chance"))
    return (
        state.join(lists, "item_id")
        .select("item_id", *own, F.inline(F.array_append("steps", to_itself)))
        .groupBy("target")
        .agg(plain + momentum * (plain - own["previous"]), own["centrality"])
        .toDF("item_id", "centrality", "previous")
    )
