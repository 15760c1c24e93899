"""Rows of small integers packed by destination, for steps that shuffle about one row per token.

As a row of its own, a token's few numbers would take up several times the text that it came from.
A parcel holds all rows that a task has for one shard, in a few bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nearshelf.llm.arrays import group_indices_by_key

SCHEMA = "shard int, kind int, tag int, payload binary"

_ROWS_PER_PARCEL = 2**17


class Parcel(NamedTuple):
    """``rows`` has one array per column. What ``tag`` means depends on the kind."""

    tag: int
    rows: np.ndarray


def pack_parcels(
    kind: int, shards: np.ndarray | int, *columns: np.ndarray, tag: int = 0
) -> pa.RecordBatch:
    """Pack rows for their shards, in order. They pack best if sorted by their first column."""
    size = len(columns[0])
    groups = (
        [(shards, np.arange(size))]
        if isinstance(shards, int)
        else group_indices_by_key(shards)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    addresses = []
    payloads = []
    for shard, places in groups:
        for start in range(0, len(places), _ROWS_PER_PARCEL):
            part = places[start : start + _ROWS_PER_PARCEL]
            rows = np.array([column.take(part) for column in columns], "<i8")
            rows[0, 1:] = np.diff(rows[0])
            planes = rows.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
            addresses.append(shard)
            payloads.append(
                bytes([len(columns)]) + compress(np.ascontiguousarray(planes))
            )
    return pa.record_batch(
        {
            "shard": pa.array(addresses, pa.int32()),
            "kind": pa.array([int(kind)] * len(addresses), pa.int32()),
            "tag": pa.array([tag] * len(addresses), pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(payload: bytes) -> np.ndarray:
    """The columns of one parcel."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    rows = np.zeros((payload[0], planes.shape[2]), "<i8")
    spread = rows.view(np.uint8).reshape(payload[0], -1, 8)
    for column, byte in np.argwhere(planes.max(axis=2)):
        spread[column, :, byte] = planes[column, byte]
    np.cumsum(rows[0], out=rows[0])
    return rows


def concat_parts(parts: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Several parts with ``width`` columns as one."""
    return np.hstack([np.zeros((width, 0), np.int64), *parts])


def rebatch_parts(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Parts stacked into blocks that just reach ``size`` rows; the last may be smaller."""
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += part.shape[1]
        if rows >= size:
            waiting, rows = [np.hstack(waiting)], 0
            yield waiting.pop()
    if rows:
        waiting = [np.hstack(waiting)]
        yield waiting.pop()


class ParcelReader:
    """The parcels of one shard as they stream in. Kinds must be taken in ascending order."""

    def __init__(self, batches: Iterable[pa.RecordBatch]) -> None:
        self._rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        self._next = next(self._rows, None)
        self.shard = None if self._next is None else self._next[0].as_py()

    def take(self, kind: int) -> Iterator[Parcel]:
        """The parcels of a kind, by ascending tag."""
        while self._next is not None and self._next[1].as_py() == kind:
            (*_, tag, payload), self._next = self._next, next(self._rows, None)
            yield Parcel(tag.as_py(), unpack(payload.as_py()))

    def parts(self, kind: int) -> Iterator[np.ndarray]:
        """The rows of a kind, parcel by parcel."""
        return (parcel.rows for parcel in self.take(kind))


def map_shards(
    parcels: DataFrame,
    shards: int,
    handle: Callable[[ParcelReader], Iterator[pa.RecordBatch]],
    schema: str = SCHEMA,
) -> DataFrame:
    """Shuffle parcels to their shards, and let ``handle`` work on each shard that has any."""

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inbox = ParcelReader(batches)
        if inbox.shard is not None:
            yield from handle(inbox)

    delivered = parcels.repartitionById(shards, "shard").sortWithinPartitions(
        "kind", "tag"
    )
    return delivered.mapInArrow(deliver, schema)
