"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.graph.components import label_components
from nearshelf.llm.bk_forest import BKForest, build_forest, find_match_components
from nearshelf.llm.texts import annotate, clean_text_column
from nearshelf.operators.joins import broadcast_if_small, lookup_join, spread
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.sources.scratch import materialize_table

_SHINGLE_BATCH_SIZE = 2**16 - 1
# Keys are lengthened until trees of unrelated fingerprints have roughly this many nodes or fewer.
_TREE_NODES = 2_000
_MAX_TABLES = 64


@dataclass(frozen=True)
class SimHashParams:
    """Near-duplicate matching parameters. ``shard_nodes`` affects task size, never results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_nodes: int = 50_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.shard_nodes < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                f"Sizes must be positive and max_distance from 0 to 63: {self}"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    params: SimHashParams = SimHashParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint``, ``component_id`` and ``kept`` flag for each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``; the search is exact.
    ``component_id`` is the minimum id in the row's connected component, and the row with that id
    is ``kept``. Null texts and texts without words have fingerprint 0 and are matched as usual.
    Duplicate rows get the same result. A row with a null id matches nothing, has a null
    ``component_id`` and is kept.

    Texts are never shuffled, and fingerprints are deduplicated before the search.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    fingerprints = materialize_table(
        with_fingerprints(texts, params).select("id", "fingerprint")
    )
    distinct_fingerprints = materialize_table(
        fingerprints.filter(F.col("id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    edges = _find_spanning_edges(distinct_fingerprints.select("fingerprint"), params)
    labels = label_components(edges).withColumnRenamed("item_id", "fingerprint")
    duplicates = materialize_table(
        lookup_join(distinct_fingerprints, labels, ["fingerprint"], "left")
        .filter((F.col("copies") > 1) | F.col("label").isNotNull())
        .select(
            "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    min_ids = duplicates.groupBy("label").agg(F.min("first_id").alias("smallest"))
    members = lookup_join(duplicates, min_ids, ["label"]).select(
        "fingerprint", "smallest"
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return lookup_join(fingerprints, members, ["fingerprint"], "left").select(
        F.col("id").alias(id_col),
        "fingerprint",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    params: SimHashParams = SimHashParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicate_groups``, with all columns.

    Rows that share an id are treated as one document, and at most one of them is kept. Texts are
    shuffled only if the set of excluded ids is too large to broadcast.
    """
    groups = find_near_duplicate_groups(docs, params, id_col=id_col, text_col=text_col)
    flagged_ids = materialize_table(
        groups.filter(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_docs = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    deduplicated = lookup_join(
        keyed_docs, broadcast_if_small(flagged_ids.select("id")), ["id"], "anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = lookup_join(
            keyed_docs, broadcast_if_small(duplicate_ids), ["id"], "semi"
        )
        first_per_id = top_k_per_key(
            duplicate_rows, ["id"], [F.xxhash64(F.to_json("row"))], 1
        )
        deduplicated = deduplicated.unionByName(first_per_id.drop("rank"))
    return deduplicated.select("row.*")


def with_fingerprints(
    docs: DataFrame, params: SimHashParams = SimHashParams(), *, text_col: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        buffer = b"".join(
            _compute_fingerprint(text.as_buffer().to_pybytes(), params)
            for text in texts
        )
        yield {"fingerprint": np.frombuffer(buffer, np.int64)}

    return annotate(
        docs, clean_text_column(text_col), "fingerprint bigint", fingerprint_batch
    )


def _compute_fingerprint(text: bytes, params: SimHashParams) -> bytes:
    words = text.lower().split()
    shingle_size = min(params.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(params.seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(islice(digests, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def build_key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks so that any two fingerprints within ``max_distance`` share a masked key.

    Bits are assigned to blocks round-robin, and each mask omits ``max_distance`` blocks (Manku,
    Jain and Das Sarma, 2007). Larger corpora use more blocks, giving more masks but longer keys.
    """
    n_blocks = max_distance + 1
    while (
        n_fingerprints > _TREE_NODES * 2 ** (64 * (1 - max_distance / n_blocks))
        and math.comb(n_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(fingerprints: DataFrame, params: SimHashParams) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all matches.

    Each partition of a shard probes its own trees locally. If a shard was split, its trees are
    also sent to its other partitions: by broadcast if small enough, otherwise by shuffle.
    """
    forests = materialize_table(_build_shard_forests(fingerprints, params))
    forest_struct = F.struct(*BKForest._fields)
    comparisons = forests.select(F.array(forest_struct).alias("forests"))
    split_shards = forests.filter(F.col("parts") > 1)
    if not split_shards.isEmpty():
        trees = broadcast_if_small(split_shards, len(BKForest._fields) * F.size("keys"))
        probes = split_shards.filter(F.col("part") > 0).select(
            "shard",
            F.col("part").alias("own_part"),
            F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part"),
            forest_struct.alias("probes"),
        )
        trees = trees.select("shard", "part", forest_struct.alias("trees"))
        partition_pairs = spread(
            probes.join(trees, ["shard", "part"]), "shard", "own_part", "part"
        )
        comparisons = comparisons.unionByName(
            partition_pairs.select(F.array("trees", "probes").alias("forests"))
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for comparison in batch["forests"]:
                endpoints = find_match_components(
                    list(map(_as_forest, comparison.values)), params.max_distance
                )
                yield pa.record_batch(list(endpoints), names=["item_a", "item_b"])

    return comparisons.mapInArrow(find_edges, "item_a bigint, item_b bigint")


def _build_shard_forests(fingerprints: DataFrame, params: SimHashParams) -> DataFrame:
    """Return one row per shard partition, with a BK-tree per key. Skewed shards are split."""
    n_fingerprints = fingerprints.count()
    masks = build_key_masks(n_fingerprints, params.max_distance)
    n_shards = max(1, math.ceil(n_fingerprints * len(masks) / params.shard_nodes))
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    entries = entries.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    n_partitions = F.round(F.count("*") / params.shard_nodes).cast("int")
    oversized = (
        entries.groupBy("shard")
        .agg(n_partitions.alias("parts"))
        .filter(F.col("parts") > 1)
    )
    salted_entries = (
        lookup_join(
            entries, broadcast_if_small(materialize_table(oversized)), ["shard"], "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    )
    partition_cols = ["shard", "part", "parts"]

    def build_partition_forest(partition: pa.Table) -> pa.Table:
        forest = build_forest(
            partition["key"].to_numpy(), partition["fingerprint"].to_numpy()
        )
        arrays = {name: [values] for name, values in forest._asdict().items()}
        return pa.table({name: partition[name][:1] for name in partition_cols} | arrays)

    forest_ddl = ", ".join(f"{name} array<bigint>" for name in BKForest._fields)
    return (
        spread(salted_entries, *partition_cols, grows_to=n_fingerprints * len(masks))
        .groupBy(*partition_cols)
        .applyInArrow(
            build_partition_forest, f"shard bigint, part int, parts int, {forest_ddl}"
        )
    )


def _as_forest(value: pa.StructScalar) -> BKForest:
    return BKForest(*(value[name].values.to_numpy() for name in BKForest._fields))
