"""Lower bounds on item norms, stored in a bounded-size sketch that is broadcast to every task.

Ids share slots, and each slot stores their minimum squared norm, quantized down to one byte. More
items loosen the bounds but never invalidate them, so only pairs that would fail anyway are pruned.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SLOTS = 12_000_017
_SLOTS_PER_ITEM = 10

# Quantization level 0 encodes a norm of 0, and level _UNIT encodes a norm of 1.
_LEVELS, _LEVELS_PER_DOUBLING, _UNIT = 256, 8, 64

NormLowerBoundFn = Callable[[pa.ChunkedArray], np.ndarray]


def build_norm_lower_bound_fn(
    norms: DataFrame, item_count: int, numbered: bool = False
) -> NormLowerBoundFn:
    """Build an executor-side function that maps item ids to lower bounds on ``sqrt(norm_sq)``.

    If ids are ``numbered`` from 0 in norm order, only consecutive ids share a slot, so the bounds
    stay tight regardless of the item count.
    """
    num_slots = min(_SLOTS_PER_ITEM * item_count + 1, MAX_SLOTS)
    ids_per_slot = item_count // num_slots + 1 if numbered else 1
    level = (
        F.floor(F.log2(F.least("norm_sq", F.lit(1e300))) * _LEVELS_PER_DOUBLING) + _UNIT
    )
    level = F.least(F.greatest(level, F.lit(0)), F.lit(_LEVELS - 1)).cast("smallint")
    slot = F.pmod(F.expr(f"item_id div {ids_per_slot}"), F.lit(num_slots)).cast("int")
    min_levels = norms.groupBy(slot).agg(F.min(level)).toArrow()
    levels = np.zeros(num_slots, np.uint8)
    levels[min_levels[0].to_numpy()] = min_levels[1].to_numpy()
    broadcast_levels = norms.sparkSession.sparkContext.broadcast(levels)
    norm_by_level = np.sqrt(
        np.exp2((np.arange(_LEVELS) - _UNIT) / _LEVELS_PER_DOUBLING)
    )
    norm_by_level[0] = 0.0
    return lambda ids: norm_by_level[
        broadcast_levels.value[
            ids.to_numpy().astype(np.int64) // ids_per_slot % num_slots
        ]
    ]
