"""Shuffle large numbers of narrow rows as compressed columnar blocks, and reduce them with Arrow.

Spark shuffles row by row, with eight bytes for every number, and sorts or spills what it cannot
aggregate in memory. Here rows with the same target task are packed into one *block*, in which
each column is split into byte planes that compress well. The number of tasks scales with the
number of entries, so each task can reduce its partition in memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.functions.numeric import salt_bucket_id

# Approximate number of entries to pack or reduce at a time.
ENTRIES_PER_TASK = 1_500_000
# Smaller tasks are not worth the overhead, even if cores are idle.
MIN_ENTRIES_PER_TASK = 50_000
# Upper bound on the task count, unless spark.sql.shuffle.partitions is higher.
MAX_TASKS = 20_000

PACKED_BLOCK_SCHEMA = (
    "task int, cargo string, row_count bigint, entry_count bigint, content binary"
)
_TASK = "_task"

Reducer = Callable[[pa.Table], pa.Table]
# A block's row count, entry count and compressed content.
PackedBlock = tuple[int, int, bytes]
# The blocks received by a task, keyed by payload name.
BlocksByPayload = dict[str, list[PackedBlock]]


@dataclass(frozen=True)
class PayloadSpec:
    """A row type that is shuffled as packed blocks. Several payloads can share one shuffle.

    Attributes:
        name: identifies the payload within a shuffle.
        schema: numeric and boolean columns, or arrays of them with equal lengths within a row.
        ascending: array columns of ascending, non-null integers, which are delta-encoded.
    """

    name: str
    schema: pa.Schema
    ascending: Sequence[str] = ()

    def send(
        self, rows: DataFrame, task: Column, combiner: Reducer | None = None
    ) -> DataFrame:
        """Pack ``rows`` into blocks, grouped by target ``task``."""

        def combine_and_pack(table: pa.Table) -> Iterator[pa.RecordBatch]:
            table = combiner(table) if combiner else table
            return self.pack(table, table[_TASK].to_numpy())

        return pack_rows(
            rows.withColumn(_TASK, task).select(*self.schema.names, _TASK),
            combine_and_pack,
        )

    def pack(
        self, table: pa.Table, task_ids: np.ndarray | int
    ) -> Iterator[pa.RecordBatch]:
        """Encode the rows of ``table`` as one block per target task. Runs on the executor."""
        if table.num_rows:
            task_ids = pa.array(np.broadcast_to(task_ids, len(table)).astype(np.int32))
            table = table.select(self.schema.names).append_column(_TASK, task_ids)
            yield _encode_blocks(table, self)

    def unpack(self, received: BlocksByPayload, explode: bool = False) -> pa.Table:
        """Pop and decode this payload's blocks from ``received``. Null arrays become empty."""
        return _decode_blocks(received.pop(self.name, []), self, explode)

    def unpack_each(self, received: BlocksByPayload) -> Iterator[pa.Table]:
        """Like ``unpack``, but yield one or more tables to use less memory on large blocks."""
        yield _decode_blocks([], self, False)
        while received.get(self.name):
            yield _decode_blocks([received[self.name].pop()], self, False)

    def forward(self, received: BlocksByPayload, task: int) -> Iterator[pa.RecordBatch]:
        """Forward this payload's blocks to ``task`` without decoding them."""
        if blocks := received.pop(self.name, []):
            yield _build_block_batch(
                np.full(len(blocks), task, np.int32), self, *zip(*blocks)
            )

    def fields(self) -> tuple[dict[str, pa.DataType], dict[str, pa.DataType]]:
        """Return the types of the scalar columns and the element types of the array columns."""
        array_types = {
            f.name: f.type.value_type for f in self.schema if pa.types.is_list(f.type)
        }
        return {
            f.name: f.type for f in self.schema if f.name not in array_types
        }, array_types


def pack_rows(
    rows: DataFrame, pack: Callable[[pa.Table], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Convert ``rows`` to blocks with ``pack``, a bounded number of entries at a time."""
    array_cols = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    target_entries = ENTRIES_PER_TASK

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, array_cols, target_entries):
            yield from pack(table)

    return rows.mapInArrow(pack_partition, PACKED_BLOCK_SCHEMA)


def shuffle_and_process(
    blocks: DataFrame,
    num_tasks: int,
    handler: Callable[[int, BlocksByPayload], Iterable[pa.RecordBatch]],
    schema: str = PACKED_BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle ``blocks`` and call ``handler`` with the id and blocks of each non-empty task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        received = defaultdict(list)
        for batch in batches:
            for task, name, *block in zip(*batch.to_pydict().values()):
                received[name].append(tuple(block))
        if received:
            yield from handler(task, received)

    return blocks.repartitionById(num_tasks, "task").mapInArrow(
        process_partition, schema
    )


def shuffle_and_process_in_batches(
    blocks: DataFrame,
    handler: Callable[[BlocksByPayload], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``shuffle_and_process``, for data of unknown size in many more buckets than tasks.

    Each task reads its buckets in order and passes them to ``handler`` in batches of about
    ``ENTRIES_PER_TASK`` entries. A bucket is never split across batches.
    """
    target_entries = ENTRIES_PER_TASK

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        received = defaultdict(list)
        buffered_entries = 0
        prev_bucket = None
        for batch in batches:
            for bucket, name, row_count, entry_count, content in zip(
                *batch.to_pydict().values()
            ):
                if buffered_entries >= target_entries and bucket != prev_bucket:
                    yield from handler(received)
                    received, buffered_entries = defaultdict(list), 0
                received[name].append((row_count, entry_count, content))
                buffered_entries = buffered_entries + entry_count
                prev_bucket = bucket
        if received:
            yield from handler(received)

    return (
        blocks.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(process_partition, schema)
    )


def task_count(spark: SparkSession, entries: float, per_task: int) -> int:
    """Return the number of tasks needed to process ``entries`` at up to about ``per_task`` each."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, entries / MIN_ENTRIES_PER_TASK
    )
    max_tasks = max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(math.ceil(max(entries / per_task, parallelism, 1)), max_tasks)


def reduce_by(
    rows: DataFrame,
    keys: Sequence[Column | str],
    entries: float,
    reducer: Reducer,
    schema: str,
    combiner: Reducer | None = None,
    explode: bool = True,
    ascending: Sequence[str] = (),
) -> DataFrame:
    """Partition ``rows`` by ``keys`` and reduce all the keys of a partition in one call.

    Args:
        rows: numeric and boolean columns, or arrays of them with equal lengths within a row.
        keys: the partition keys. The entries of any one key must fit in a single task.
        entries: the estimated row count after the arrays are zipped and exploded.
        reducer: maps a task's exploded rows to result rows. Not called on empty input.
        schema: the output schema.
        combiner: pre-aggregates a batch of ``rows`` before the shuffle, preserving its schema.
        explode: if false, ``reducer`` receives unexploded arrays, with null arrays as empty.
        ascending: the array columns to delta-encode; see ``PayloadSpec``.
    """
    payload = PayloadSpec("rows", to_arrow_schema(rows.schema), ascending)
    num_tasks = task_count(rows.sparkSession, entries, ENTRIES_PER_TASK)

    def reduce(task: int, received: BlocksByPayload) -> Iterator[pa.RecordBatch]:
        table = payload.unpack(received, explode)
        if table.num_rows:
            yield from reducer(table).to_batches(MIN_ENTRIES_PER_TASK)

    return shuffle_and_process(
        payload.send(rows, salt_bucket_id(num_tasks, *keys), combiner),
        num_tasks,
        reduce,
        schema,
    )


def sum_columns(table: pa.Table, *names: str) -> pa.Table:
    """Sum the columns in ``names``, grouping by all other columns."""
    keys = [name for name in table.column_names if name not in names]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in names]
    )
    return sums.rename_columns({f"{name}_sum": name for name in names}).select(
        table.column_names
    )


def nest_by_key(table: pa.Table, owner: str, name: str) -> pa.Table:
    """Group consecutive rows by ``owner``, nesting other columns in the struct array ``name``."""
    keys = table[owner].combine_chunks()
    key_indices = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.diff(key_indices, prepend=-1))
    values = table.drop_columns(owner)
    fields = [column.combine_chunks() for column in values.columns]
    entries = pa.StructArray.from_arrays(fields, values.column_names)
    offsets = np.append(starts, len(table)).astype(np.int32)
    return pa.table(
        {owner: keys.take(starts), name: pa.ListArray.from_arrays(offsets, entries)}
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], array_cols: Sequence[str], entries: int
) -> Iterator[pa.Table]:
    buffer, buffered_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_entries += batch.num_rows + (
            len(batch[array_cols[0]].flatten()) if array_cols else 0
        )
        if buffered_entries >= entries:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_entries = [], 0
    if buffered_entries:
        yield pa.Table.from_batches(buffer)


def _encode_blocks(table: pa.Table, payload: PayloadSpec) -> pa.RecordBatch:
    scalar_types, array_types = payload.fields()
    table = table.combine_chunks().sort_by(_TASK)
    task_ids, starts = np.unique(table[_TASK].to_numpy(), return_index=True)
    sizes = np.ones(len(table), np.int32)
    if array_types:
        sizes = (
            pc.list_value_length(table[next(iter(array_types))]).fill_null(0).to_numpy()
        )
    row_offsets = np.append(starts, len(table))
    entry_offsets = np.append(0, np.cumsum(sizes))[row_offsets]
    row_planes = _to_byte_planes(
        [pa.array(sizes), *(table[name] for name in scalar_types)], len(table)
    )
    entries = {name: pc.list_flatten(table[name]) for name in array_types}
    entries |= {
        name: _delta_encode(entries[name].to_numpy(), sizes)
        for name in payload.ascending
    }
    entry_planes = _to_byte_planes(list(entries.values()), entry_offsets[-1])
    codec = pa.Codec("zstd", 1)
    contents = [
        codec.compress(row_chunk.tobytes() + entry_chunk.tobytes(), asbytes=True)
        for row_chunk, entry_chunk in zip(
            np.hsplit(row_planes, row_offsets[1:-1]),
            np.hsplit(entry_planes, entry_offsets[1:-1]),
        )
    ]
    return _build_block_batch(
        task_ids, payload, np.diff(row_offsets), np.diff(entry_offsets), contents
    )


def _build_block_batch(
    task_ids: np.ndarray, payload: PayloadSpec, *block_columns: Sequence
) -> pa.RecordBatch:
    names = [field.split()[0] for field in PACKED_BLOCK_SCHEMA.split(", ")]
    return pa.record_batch(
        [task_ids, [payload.name] * len(task_ids), *map(pa.array, block_columns)], names
    )


def _decode_blocks(
    blocks: Iterable[PackedBlock], payload: PayloadSpec, explode: bool
) -> pa.Table:
    scalar_types, array_types = payload.fields()
    row_types = [pa.int32(), *scalar_types.values()]
    codec = pa.Codec("zstd")
    row_width, entry_width = (
        sum(_byte_width(dtype) + 1 for dtype in types)
        for types in (row_types, array_types.values())
    )
    row_planes = [np.empty((row_width, 0), np.uint8)]
    entry_planes = [np.empty((entry_width, 0), np.uint8)]
    for row_count, entry_count, content in blocks:
        data = np.frombuffer(
            codec.decompress(
                content, row_width * row_count + entry_width * entry_count
            ),
            np.uint8,
        )
        row_planes.append(data[: row_width * row_count].reshape(row_width, row_count))
        entry_planes.append(
            data[row_width * row_count :].reshape(entry_width, entry_count)
        )
    row_planes = np.hstack(row_planes)
    entry_planes = np.hstack(entry_planes)
    sizes, *columns = _from_byte_planes(row_planes, row_types)
    sizes, flattened = sizes.to_numpy(), dict(
        zip(array_types, _from_byte_planes(entry_planes, array_types.values()))
    )
    flattened |= {
        name: _delta_decode(flattened[name].to_numpy(), sizes)
        for name in payload.ascending
    }
    if not explode:
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        columns += [
            pa.ListArray.from_arrays(offsets, values) for values in flattened.values()
        ]
    elif array_types:
        parent_indices = np.repeat(np.arange(len(sizes)), sizes)
        columns = [
            *(column.take(parent_indices) for column in columns),
            *flattened.values(),
        ]
    return pa.table(columns, names=[*scalar_types, *array_types])


def _delta_encode(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode flattened lists of the given ``sizes``, restarting at each list."""
    deltas = values - np.roll(values, 1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    deltas[starts] = values[starts]
    return pa.array(deltas)


def _delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Invert ``_delta_encode``. Integer overflow in the prefix sums cancels out."""
    prefix_sums = np.cumsum(np.insert(deltas, 0, 0), dtype=deltas.dtype)
    return pa.array(
        prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes)
    )


def _to_byte_planes(
    columns: Sequence[pa.Array | pa.ChunkedArray], length: int
) -> np.ndarray:
    """Build a matrix with, for each column, one row per byte position and one null mask row."""
    planes = np.empty(
        (sum(_byte_width(column.type) + 1 for column in columns), length), np.uint8
    )
    start = 0
    for column in columns:
        width = _byte_width(column.type)
        values = np.ascontiguousarray(column.fill_null(pa.scalar(0).cast(column.type)))
        planes[start : start + width] = values.view(np.uint8).reshape(length, width).T
        planes[start + width] = np.asarray(column.is_null())
        start += width + 1
    return planes


def _from_byte_planes(
    planes: np.ndarray, types: Iterable[pa.DataType]
) -> Iterator[pa.Array]:
    """Invert ``_to_byte_planes``."""
    for dtype in types:
        width = _byte_width(dtype)
        values = (
            np.ascontiguousarray(planes[:width].T).view(dtype.to_pandas_dtype()).ravel()
        )
        null_mask = planes[width].astype(bool)
        planes = planes[width + 1 :]
        yield pa.array(values, dtype, mask=null_mask if null_mask.any() else None)


def _byte_width(kind: pa.DataType) -> int:
    return math.ceil(kind.bit_width / 8)
