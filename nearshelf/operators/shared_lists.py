"""Join rows to large shared lists without shuffling a copy of the list for every row.

Rows are hash-partitioned into large blocks. Each block requests the lists its rows reference and
receives each list once. It then joins them to its rows locally, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.functions.numeric import salt_bucket_count, salt_bucket_id
from nearshelf.operators import parcels
from nearshelf.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from nearshelf.operators.parcels import (
    PayloadSpec,
    BlocksByPayload,
    Reducer,
    shuffle_and_process,
    pack_rows,
    task_count,
)
from nearshelf.sources.scratch import materialize, materialize_table

# Target number of list entries referenced by a block's rows. A block stores each list only once.
ENTRIES_PER_BLOCK = 30_000_000
# Neighbourhoods with more links than this in total are split across blocks.
LINKS_PER_NEIGHBOURHOOD = 5_000
# Max rows for a key to serve as an anchor (estimated), and for an owner to be anchored to a key.
_MAX_ANCHOR_ROWS, _MAX_ANCHORED_ROWS = 2_000, 200
# Sampling one in this many rows is enough to detect hot keys.
_COUNTING_STEP = 100

_BLOCK = "_block"
_KEEPER = "_keeper"
_LIST = "_list"


def reduce_with_lists(
    rows: DataFrame,
    owner: str,
    lists: DataFrame,
    estimated_entries: float,
    reducer: Reducer,
    schema: str,
    near: str | None = None,
    needed: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lists`` and apply ``reducer`` to batches of whole ``owner`` groups.

    Args:
        rows: numeric and boolean columns, including an integer join key named as in ``lists``.
        owner: the grouping column. Groups are never split, so each must reference a bounded
            number of list entries.
        lists: the join key, followed by numeric arrays of equal length within each row.
        estimated_entries: approximate total number of list entries in the joined rows.
        reducer: receives joined rows sorted by ``owner`` and then by the join key (a bigint).
        schema: the output schema.
        near: a column used only to co-locate owners with similar lists in one block. It must be
            constant per owner, and each value must be shared by a bounded number of owners.
        needed: a column that is null in rows that do not need their list.
    """
    key, first_array_col, *_ = lists.columns
    num_blocks = task_count(rows.sparkSession, estimated_entries, ENTRIES_PER_BLOCK)
    chunk_size = parcels.ENTRIES_PER_TASK
    batch_size = parcels.MIN_ENTRIES_PER_TASK
    rows, lists = (
        df.withColumn(key, F.col(key).cast("bigint")) for df in (rows, lists)
    )
    row_spec = PayloadSpec(
        "rows", to_arrow_schema((rows.drop(near) if near else rows).schema)
    )
    list_spec = PayloadSpec("lists", to_arrow_schema(lists.schema))
    request_spec = PayloadSpec(
        "requests", pa.schema({key: pa.int64(), _BLOCK: pa.int32()})
    )

    def request_lists(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from row_spec.pack(table, table[_BLOCK].to_numpy())
        table = table.filter(table[needed].is_valid()) if needed else table
        requests = _distinct(table.select([key, _BLOCK, _KEEPER]).drop_null()).sort_by(
            key
        )
        yield from request_spec.pack(requests, requests[_KEEPER].to_numpy())

    def serve_lists(
        task_id: int, payloads: BlocksByPayload
    ) -> Iterator[pa.RecordBatch]:
        yield from row_spec.forward(payloads, task_id)
        local_lists = list_spec.unpack(payloads)
        requests = _with_list_indices(
            _distinct(request_spec.unpack(payloads)), local_lists, key
        ).drop_null()
        by_block = requests.sort_by(_LIST).group_by(_BLOCK, use_threads=False)
        for block_id, list_indices in zip(
            *by_block.aggregate([(_LIST, "list")]).columns
        ):
            yield from list_spec.pack(
                local_lists.take(list_indices.values), block_id.as_py()
            )

    def reduce_block(
        block_id: int, payloads: BlocksByPayload
    ) -> Iterator[pa.RecordBatch]:
        block_lists = pa.concat_tables(list_spec.unpack_each(payloads)).combine_chunks()
        block_rows = _with_list_indices(
            row_spec.unpack(payloads), block_lists, key
        ).combine_chunks()
        block_rows = block_rows.sort_by([(owner, "ascending"), (key, "ascending")])
        sizes = (
            pc.list_value_length(block_lists[first_array_col])
            .take(block_rows[_LIST])
            .fill_null(0)
        )
        for chunk in _split_on_key_boundaries(
            block_rows, owner, sizes.to_numpy() + 1, chunk_size
        ):
            for name in block_lists.column_names[1:]:
                chunk = chunk.append_column(name, block_lists[name].take(chunk[_LIST]))
            yield from reducer(chunk.drop_columns(_LIST)).to_batches(batch_size)

    partition_cols = {
        _BLOCK: salt_bucket_id(num_blocks, near or owner),
        _KEEPER: salt_bucket_id(num_blocks, key),
    }
    packed = pack_rows(rows.withColumns(partition_cols), request_lists).union(
        list_spec.send(lists, partition_cols[_KEEPER])
    )
    return shuffle_and_process(
        shuffle_and_process(packed, num_blocks, serve_lists),
        num_blocks,
        reduce_block,
        schema,
    )


def with_neighbourhoods(links: DataFrame, owner: str, member: str) -> DataFrame:
    """Materialize ``links`` with a ``neighbourhood`` that tends to group owners by shared members.

    The value is a MinHash over an owner and its small set of members, suitable as the ``near``
    column of ``reduce_with_lists``. Oversized neighbourhoods around a hub are split by salting.
    """
    name = "neighbourhood"
    min_hash = F.least(F.xxhash64(owner), F.xxhash64(member))
    links = materialize_table(
        links.withColumn(name, F.min(min_hash).over(Window.partitionBy(owner)))
    )
    salt_counts = links.groupBy(name).agg(
        salt_bucket_count(F.count("*"), LINKS_PER_NEIGHBOURHOOD).alias("_n")
    )
    oversized = broadcast_if_small(materialize(salt_counts.where(F.col("_n") > 1)))
    salted_key = F.xxhash64(name, salt_bucket_id(F.coalesce("_n", F.lit(1)), owner))
    return (
        lookup_join(links, oversized, [name], "left")
        .withColumn(name, salted_key)
        .drop("_n")
    )


def with_anchors(rows: DataFrame, owner: str, key: str, source: DataFrame) -> DataFrame:
    """Add an ``anchor`` column for use as ``near`` in ``reduce_with_lists``.

    The anchor is a MinHash over an owner's keys, excluding hot keys in ``source``, the materialized
    table that ``rows`` come from. ``rows`` should already be partitioned by ``owner``, in which
    case, unlike in ``with_neighbourhoods``, they are not shuffled.
    """
    sample_counts = (
        source.where(salt_bucket_id(_COUNTING_STEP, owner, key) == 0)
        .groupBy(key)
        .count()
    )
    hot_keys = sample_counts.toDF(key, "_n").where(
        F.col("_n") * _COUNTING_STEP > _MAX_ANCHOR_ROWS
    )
    hot_keys = materialize(hot_keys)
    owner_hash = F.xxhash64(owner)
    owner_window = Window.partitionBy(owner)
    if not is_broadcastable(hot_keys):
        return rows.withColumn("anchor", owner_hash)
    min_hash = F.min(F.when(F.col("_n").isNull(), F.xxhash64(key))).over(owner_window)
    anchor = F.coalesce(
        F.when(F.count("*").over(owner_window) <= _MAX_ANCHORED_ROWS, min_hash),
        owner_hash,
    )
    return (
        lookup_join(rows, F.broadcast(hot_keys), [key], "left")
        .withColumn("anchor", anchor)
        .drop("_n")
    )


def explode_arrays(rows: pa.Table, array_cols: Sequence[str]) -> pa.Table:
    """Explode the equal-length ``array_cols`` together, producing one row per array position."""
    sizes = pc.list_value_length(rows[array_cols[0]]).fill_null(0).to_numpy()
    exploded = rows.drop_columns(list(array_cols)).take(
        np.repeat(np.arange(len(rows)), sizes)
    )
    for name in array_cols:
        exploded = exploded.append_column(name, pc.list_flatten(rows[name]))
    return exploded


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _with_list_indices(rows: pa.Table, lists: pa.Table, key: str) -> pa.Table:
    list_indices = pa.table(
        {key: lists[key], _LIST: np.arange(len(lists), dtype=np.int32)}
    )
    return rows.join(list_indices, key, use_threads=False)


def _split_on_key_boundaries(
    rows: pa.Table, owner: str, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Table]:
    """Split sorted ``rows`` between owners, so each chunk's ``sizes`` total about ``target_size``."""
    owner_codes = (
        rows[owner].combine_chunks().dictionary_encode(null_encoding="encode").indices
    )
    group_starts = np.flatnonzero(np.diff(owner_codes, prepend=-1))
    size_offsets = (np.cumsum(sizes) - sizes)[group_starts]
    boundaries = [
        *group_starts[np.diff(size_offsets // target_size, prepend=-1) > 0],
        len(rows),
    ]
    return (
        rows.slice(start, end - start) for start, end in zip(boundaries, boundaries[1:])
    )
