"""Connected components of the item similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.joins import lookup_join, lookup_pair_items
from nearshelf.sources.scratch import materialize, materialize_table

# Number of edges a single task processes in memory at a time.
MAX_EDGES_PER_BATCH = 500_000


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``group_id`` (smallest member id) and ``group_size`` per item in ``pairs``."""
    return relabel_by_min_id(materialize(label_components(pairs)), "group")


def label_components(pairs: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``item_id`` in the edge list (item_a, item_b).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every
    item into the local component label with the lowest hash. The graph shrinks by a constant
    factor regardless of topology, so even long paths need only O(log n) iterations.
    """
    edges = materialize(
        pairs.select(
            *(F.col(endpoint).cast("bigint") for endpoint in ("item_a", "item_b"))
        )
    )
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > MAX_EDGES_PER_BATCH:
        label_hash = F.xxhash64(F.lit(len(mappings)), "label")
        representatives = (
            _label_local_components(edges)
            .groupBy("item_id")
            .agg(F.min_by("label", label_hash).alias("label"))
        )
        mappings.append(materialize_table(representatives))
        contracted_edges = lookup_pair_items(edges, mappings[-1]).select(
            F.least("label_a", "label_b").alias("item_a"),
            F.greatest("label_a", "label_b").alias("item_b"),
        )
        edges = materialize(
            contracted_edges.filter(F.col("item_a") != F.col("item_b")).distinct()
        )
    return _resolve_labels(
        [*mappings, materialize_table(_label_local_components(edges.coalesce(1)))]
    )


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's smallest connected index, given current ``roots`` and 2 x N ``edges``."""
    edges = roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _label_local_components(edges: DataFrame) -> DataFrame:
    """For each chunk of edges, label every item with the smallest id reachable within that chunk.

    This covers at least direct neighbours, and entire paths whose edges fall in the same chunk.
    """
    chunk_size = MAX_EDGES_PER_BATCH

    def label_chunk(chunk: list[np.ndarray]) -> pa.RecordBatch:
        item_ids, indices = np.unique(np.hstack(chunk), return_inverse=True)
        roots = union_find(np.arange(len(item_ids)), indices.reshape(2, -1))
        return pa.record_batch({"item_id": item_ids, "label": item_ids[roots]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(
                np.array([batch["item_a"].to_numpy(), batch["item_b"].to_numpy()])
            )
            edge_count += batch.num_rows
            if edge_count >= chunk_size:
                yield label_chunk(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield label_chunk(chunk)

    return edges.mapInArrow(label_partition, "item_id bigint, label bigint")


def _resolve_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose (item_id, label) mappings, each of which remaps some labels of the previous one."""
    *earlier_mappings, labels = mappings
    for mapping in reversed(earlier_mappings):
        final_labels = labels.select(
            F.col("item_id").alias("label"), F.col("label").alias("final")
        )
        labels = lookup_join(mapping, final_labels, ["label"], "left").select(
            "item_id", F.coalesce("final", "label").alias("label")
        )
    return labels


def relabel_by_min_id(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (the group's smallest id) and ``<prefix>_size``."""
    groups = labels.groupBy("label").agg(
        F.min("item_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(labels.select("item_id", "label"), groups, ["label"]).drop(
        "label"
    )
