"""Pack tokenized documents into fixed-length sequences using best-fit decreasing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from nearshelf.llm.tokens import TOKEN_TYPE

WINDOW = 2048
# This many documents is enough for near-optimal packing, so shards are packed independently.
DOCUMENTS_PER_SHARD = 20_000


def shard_count(n_documents: int) -> int:
    """Return the number of shards to use for packing ``n_documents`` documents."""
    return max(1, math.ceil(n_documents / DOCUMENTS_PER_SHARD))


def pack(
    docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", window: int = WINDOW
) -> DataFrame:
    """Split documents' ``tokens`` into pieces and assign each a ``sequence_id`` and ``offset``."""
    return pack_pieces(
        split_into_pieces(docs, id_col=id_col, window=window), n_shards, window=window
    )


def split_into_pieces(
    docs: DataFrame, *, id_col: str = "doc_id", window: int = WINDOW
) -> DataFrame:
    """Split each document's ``tokens`` into pieces of ``window`` tokens plus a remainder.

    Documents that fit in one window are not split. The output has only the ID, ``start``,
    ``length``, ``doc_tokens`` and the piece's ``tokens``. Null or empty tokens produce no rows.
    Null and duplicate IDs are preserved.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    bytes_per_token = TOKEN_TYPE.itemsize
    n_tokens = (F.octet_length("tokens") / bytes_per_token).cast("bigint")
    with_counts = docs.select(
        F.col(id_col).alias("id"), "tokens", n_tokens.alias("doc_tokens")
    )
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(window))
    first_byte = (F.col("start") * bytes_per_token + 1).cast("int")
    return with_counts.withColumn(
        "start", F.explode(F.when(F.col("doc_tokens") > 0, starts))
    ).select(
        F.col("id").alias(id_col),
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(window)).alias("length"),
        "doc_tokens",
        F.substring("tokens", first_byte, window * bytes_per_token).alias("tokens"),
    )


def pack_pieces(pieces: DataFrame, n_shards: int, *, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is from 1 to ``window``.

    Pieces are hash-partitioned into shards to avoid skew from a hot source or duplicate group.
    Each shard is packed longest first, placing every piece in the open sequence that fits it most
    tightly. Ties are broken by hash, so the result is independent of input partitioning. Sequence
    IDs are unique but not consecutive. Only lengths are sent to the Python UDF, but all columns
    are shuffled, so select only the ones you need.
    """
    pieces = pieces.drop("sequence_id", "offset")
    partitioned = (
        pieces.select(F.struct("*").alias("piece"), "length")
        .withColumn("draw", F.xxhash64(*map(_to_hashable_column, pieces.schema)))
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.desc("length"), "draw")
    )

    @F.arrow_udf("number bigint, offset bigint")
    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = FreeSpaceTree(window)
        for lengths in batches:
            placements = np.array(
                [tree.place(length) for length in lengths.to_pylist()], np.int64
            )
            yield pa.StructArray.from_arrays(
                list(placements.reshape(-1, 2).T), ["number", "offset"]
            )

    # Each placement depends on the preceding rows. Marking the UDF nondeterministic stops the
    # optimizer from removing the sort or pushing later filters below the UDF.
    return partitioned.withColumn(
        "place", assign_bins.asNondeterministic()("length")
    ).select(
        "piece.*",
        (F.col("place.number") * n_shards + F.col("shard")).alias("sequence_id"),
        "place.offset",
    )


def _to_hashable_column(field: StructField) -> Column:
    """Return a field of ``piece``, as JSON if nested, since Spark cannot hash maps or variants."""
    value = F.col("piece")[field.name]
    nested_types = ArrayType | MapType | StructType | VariantType
    return F.to_json(value) if isinstance(field.dataType, nested_types) else value


def assemble_sequences(
    packed: DataFrame, *, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has ``tokens``, ``n_tokens`` (before padding) and ``piece_offsets``. A sequence is
    padded to ``window`` tokens unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    grouped = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    padded = F.rpad(concatenated, window * TOKEN_TYPE.itemsize, padding)
    return grouped.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("tokens"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


class FreeSpaceTree:
    """A segment tree of open bins (sequences), indexed by remaining capacity.

    A leaf stores its capacity if any bin has that much left, and 0 otherwise. A parent stores the
    maximum of its children (Ding et al., 2024). Finding the best fit takes one root-to-leaf
    traversal, regardless of the number of open bins.
    """

    def __init__(self, window: int) -> None:
        self._window, self._opened = window, 0
        self._first_leaf = 1 << window.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or a new one, and return (bin ID, offset)."""
        if length is None or not 1 <= length <= self._window:
            raise ValueError(
                f"A piece must hold 1 to {self._window} tokens, got {length}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            bin_id = self._by_room[capacity].pop()
            self._update(capacity)
        else:
            capacity, bin_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._by_room[capacity - length].append(bin_id)
            self._update(capacity - length)
        return bin_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._first_leaf

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])
