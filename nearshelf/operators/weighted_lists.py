"""Aggregate weighted item lists by user across partitions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from nearshelf.functions.numeric import round9_numpy
from nearshelf.operators.parcels import Reducer, nest_by_key, reduce_by
from nearshelf.operators.shared_lists import explode_arrays, reduce_with_lists

_COLUMNS = ["user_id", "factor", "item_id", "weight", "blocked"]


class WeightedLists(NamedTuple):
    """Unaggregated ``user_id``, ``factor``, ``item_id``, ``weight`` and ``blocked`` entries.

    Attributes:
        types: the SQL type of each id column.
        reduce: takes a reducer and an output schema, and applies the reducer to batches of users.
            All entries for a user are in the same batch.
    """

    types: dict[str, str]
    reduce: Callable[[Reducer, str], DataFrame]

    def fields(self, *names: str) -> list[str]:
        """Return DDL field definitions for the given id columns."""
        return [f"{name} {self.types[name]}" for name in names]


def weighted_lists_from_arrays(lists: DataFrame, entries: float) -> WeightedLists:
    """Build weighted lists from ``user_id``, ``factor`` and parallel ``item_id``/``weight`` arrays.

    ``entries`` is the estimated total entry count. The number of entries per user must be bounded.
    ``blocked`` can be set per list or per entry.
    """
    types = dict(lists.select("user_id", F.col("item_id")[0].alias("item_id")).dtypes)
    return WeightedLists(
        types, partial(reduce_by, lists.select(*_COLUMNS), ["user_id"], entries)
    )


def weighted_lists_from_sources(
    sources: DataFrame, neighbours: DataFrame, entries: float
) -> WeightedLists:
    """Build weighted lists by joining each user's source items to ``to_neighbour_arrays`` output.

    ``entries`` is the estimated total entry count. An item with a null ``factor`` contributes no
    neighbours, and a ``held_back`` item is excluded from that user's results. Users with the same
    ``anchor`` share the neighbour lists they have in common.
    """
    item_ids = sources.select("item_id").union(
        neighbours.select(F.col("neighbour_ids")[0])
    )
    source_col = F.col("item_id").alias("source_item_id")
    user_sources = sources.select(
        "user_id", source_col, "factor", "held_back", "anchor"
    )
    types = dict(user_sources.dtypes + item_ids.dtypes)
    source_type = to_arrow_type(sources.schema["item_id"].dataType)
    neighbour_lists = neighbours.select(
        F.col("item_id").alias("source_item_id"),
        F.col("neighbour_ids").cast(f"array<{types['item_id']}>").alias("item_id"),
        F.col("similarities").cast("array<double>").alias("weight"),
    )

    def explode_entries(rows: pa.Table) -> pa.Table:
        rows = rows.set_column(
            1, "source_item_id", rows["source_item_id"].cast(source_type)
        )
        rows, is_blocked = rows.drop_columns("held_back"), rows["held_back"]
        candidates = explode_arrays(
            rows.filter(rows["factor"].is_valid()), ["item_id", "weight"]
        )
        blocked = rows.drop_columns(["item_id", "weight"]).filter(is_blocked)
        blocked = blocked.append_column(
            "item_id", blocked["source_item_id"].cast(candidates["item_id"].type)
        )
        combined = pa.concat_tables(
            [candidates, blocked.append_column("weight", [np.zeros(len(blocked))])]
        )
        return combined.append_column(
            "blocked", [np.arange(len(combined)) >= len(candidates)]
        )

    def reduce(reducer: Reducer, schema: str) -> DataFrame:
        def reduce_rows(rows: pa.Table) -> pa.Table:
            return reducer(explode_entries(rows))

        return reduce_with_lists(
            user_sources,
            "user_id",
            neighbour_lists,
            entries,
            reduce_rows,
            schema,
            near="anchor",
            needed="factor",
        )

    return WeightedLists(types, reduce)


def sum_lists(lists: WeightedLists, count: int | None = None) -> DataFrame:
    """Compute ``source_count`` and a rounded ``score`` per ``user_id`` and ``item_id``.

    The score is the sum of weight times factor. Pairs with any ``blocked`` entry are excluded.
    If ``count`` is set, the result is equivalent to applying ``top_k_items`` to these scores.
    """
    user_field, item_field = lists.fields("user_id", "item_id")
    if count is None:
        return lists.reduce(
            _aggregate_scores,
            f"{user_field}, {item_field}, source_count bigint, score double",
        )
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    schema = f"{user_field}, rank int, {item_field}, score double"
    return lists.reduce(
        lambda rows: local_top_k_items(_aggregate_scores(rows), count), schema
    )


def best_entries(lists: WeightedLists, count: int) -> DataFrame:
    """Collect each user's top ``count`` items from ``sum_lists`` into (item_id, weight) ``entries``."""

    def collect_top_k(rows: pa.Table) -> pa.Table:
        top_k = local_top_k_items(_aggregate_scores(rows), count).drop_columns("rank")
        return nest_by_key(
            top_k.rename_columns({"score": "weight"}), "user_id", "entries"
        )

    user_field, item_field = lists.fields("user_id", "item_id")
    return lists.reduce(
        collect_top_k,
        f"{user_field}, entries array<struct<{item_field}, weight double>>",
    )


def contributions(lists: WeightedLists) -> DataFrame:
    """Return the ``contribution`` of each ``source_item_id`` to the ``sum_lists`` scores."""

    def compute_contributions(rows: pa.Table) -> pa.Table:
        join_keys = ["user_id", "item_id"]
        terms = rows.select(["user_id", "source_item_id", "item_id"])
        terms = terms.append_column(
            "contribution", pc.multiply(rows["factor"], rows["weight"])
        )
        blocked = rows.filter(rows["blocked"]).select(join_keys)
        return terms.join(blocked, join_keys, join_type="left anti", use_threads=False)

    user_field, source_field, item_field = lists.fields(
        "user_id", "source_item_id", "item_id"
    )
    return lists.reduce(
        compute_contributions,
        f"{user_field}, {source_field}, {item_field}, contribution double",
    )


def _aggregate_scores(entries: pa.Table) -> pa.Table:
    weighted = entries.append_column(
        "share", pc.multiply(entries["factor"], entries["weight"])
    )
    sums = weighted.group_by(["user_id", "item_id"], use_threads=False).aggregate(
        [([], "count_all"), ("share", "sum"), ("blocked", "any")]
    )
    sums = sums.filter(pc.invert(sums["blocked_any"]))
    total = sums["share_sum"].cast(pa.float64(), safe=False)
    score = pa.array(round9_numpy(total.to_numpy()), mask=total.is_null().to_numpy())
    columns = [sums["user_id"], sums["item_id"], sums["count_all"], score]
    return pa.table(columns, names=["user_id", "item_id", "source_count", "score"])


def local_top_k_items(scores: pa.Table, count: int) -> pa.Table:
    """Compute ``top_k_items`` on an Arrow table and drop ``source_count``.

    The table must contain all candidates for each of its users.
    """
    # Spark ranks NaN above all numbers, whereas Arrow would rank it below them.
    sort_keys = {"user_id": scores["user_id"], "nan": pc.is_nan(scores["score"])}
    sort_keys |= {"score": scores["score"], "item_id": scores["item_id"]}
    batch = pa.record_batch(
        {name: column.combine_chunks() for name, column in sort_keys.items()}
    )
    directions = ("ascending", "descending", "descending", "ascending")
    sort_indices = pc.sort_indices(batch, list(zip(sort_keys, directions))).to_numpy()
    user_codes = (
        batch["user_id"]
        .take(sort_indices)
        .dictionary_encode(null_encoding="encode")
        .indices
    )
    ranks = np.arange(1, len(user_codes) + 1) - np.searchsorted(user_codes, user_codes)
    output_cols = [name for name in scores.column_names if name != "source_count"]
    top_k = scores.select(output_cols).take(sort_indices[ranks <= count])
    return top_k.add_column(1, "rank", pa.array(ranks[ranks <= count], pa.int32()))
