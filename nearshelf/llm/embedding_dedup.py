"""Find near-duplicate vectors by cosine similarity within spherical k-means cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.graph.components import find_connected_components, union_find
from nearshelf.llm.arrays import lengths_to_offsets, owners, ranges
from nearshelf.llm.texts import annotate
from nearshelf.operators.joins import broadcast_if_small, lookup_join, spread
from nearshelf.sources.scratch import materialize_table

_CELL_KEY_COLUMNS = ["group", "width", "cell"]
_MAX_PRODUCTS_PER_CHUNK = 2**19
_SAMPLE_PER_CELL = 256
_MIN_SAMPLE_PER_CELL = 8
# Allows for floating-point error in the bounds used to prune comparisons.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorDedupParams:
    """Parameters for near-duplicate vector detection.

    ``min_cosine`` is the similarity threshold. The size parameters only affect performance.

    Centroids are fitted on at most ``sample_rows`` vectors. If ``cells`` is unset, it scales with
    the square root of the largest group's size, which balances assignment and comparison costs.

    A ``border_width`` of 1 finds every link, but replication grows with the number of cells. In
    high dimensions, a smaller value still gives near-perfect recall with far less replication.
    """

    min_cosine: float = 0.98
    border_width: float = 1.0
    cells: int | None = None
    sample_rows: int = 100_000
    iterations: int = 10
    block_rows: int = 4_096

    def __post_init__(self) -> None:
        sizes = (
            1 if self.cells is None else self.cells,
            self.sample_rows,
            self.block_rows,
        )
        if (
            not (0 < self.min_cosine < 1 and 0 <= self.border_width <= 1)
            or min(sizes) < 1
        ):
            raise ValueError(
                f"Shares must lie between 0 and 1, and sizes be positive: {self}"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    params: VectorDedupParams = VectorDedupParams(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns the id, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``
    for each input row.

    Two rows are linked if they have the same group and dimension and their cosine similarity, in
    double precision, is at least ``min_cosine``. Vectors near a cell boundary are replicated to
    the adjacent cell so that cross-cell links are not missed. A row has no links if its id, group
    or vector is null, or its vector is empty, zero or contains a null or non-finite value; it is
    kept as a singleton component. Duplicate rows link to each other and get the same result.
    """
    input_df = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        (F.col(group_col) if group_col else F.lit(0)).alias("group"),
        F.col(vector_col).alias("vector"),
    )
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (
        F.col("id").isNotNull()
        & F.col("group").isNotNull()
        & (F.size(F.array_compact("vector")) == F.size("vector"))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "group", "vector").alias(salt) for salt in "ab")
    )
    distinct_vectors = materialize_table(
        input_df.filter(is_valid)
        .groupBy("group", "vector")
        .agg(F.min("id").alias("item_id"), F.count("*").alias("copies"))
        .withColumn("digest", digest)
    )
    matches = materialize_table(
        _compare_in_cells(_assign_cells(distinct_vectors, params), params)
    )
    edges = matches.select(
        F.col("item_id").alias("item_a"), F.col("anchor").alias("item_b")
    )
    degrees = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    results = lookup_join(
        distinct_vectors.select("digest", "item_id", "copies"),
        degrees,
        ["digest"],
        "left",
    )
    results = lookup_join(
        results, find_connected_components(edges), ["item_id"], "left"
    )
    row_digests = input_df.select("id", F.when(is_valid, digest).alias("digest"))
    component_id = F.coalesce("group_id", "item_id", "id")
    return lookup_join(row_digests, results, ["digest"], "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def spherical_k_means(
    points: np.ndarray, cells: int, params: VectorDedupParams
) -> np.ndarray:
    """Fit unit-length centroids to ``points``, which must be normalized and in random order.

    Centroids that are near-duplicates of an earlier one are dropped, so a large cluster of
    near-duplicates gets a single centroid at its centre.
    """
    centroids = points[:cells]
    for _ in range(params.iterations):
        sums = np.zeros_like(centroids)
        for chunk in _iter_row_chunks(len(points), len(centroids)):
            np.add.at(sums, (points[chunk] @ centroids.T).argmax(axis=1), points[chunk])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(
            sums, norms, out=centroids.copy(), where=norms > _TOLERANCE
        )
        max_cosine_to_earlier = [
            np.tril(centroids[chunk] @ centroids.T, chunk.start - 1).max(axis=1)
            for chunk in _iter_row_chunks(len(centroids), len(centroids))
        ]
        centroids = centroids[np.concatenate(max_cosine_to_earlier) < params.min_cosine]
    return centroids


def _fit_centroids(
    distinct_vectors: DataFrame, params: VectorDedupParams
) -> np.ndarray:
    n_vectors, max_group_size = (
        distinct_vectors.groupBy("group")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_vectors:
        return np.ones((1, 1))
    max_cells = math.ceil(params.sample_rows / _MIN_SAMPLE_PER_CELL)
    n_cells = params.cells or min(math.ceil(math.sqrt(max_group_size / 32)), max_cells)
    sample_size = min(n_cells * _SAMPLE_PER_CELL, params.sample_rows)
    is_candidate = F.pmod("digest.a", F.lit(n_vectors)) < 2 * max(
        sample_size, _SAMPLE_PER_CELL
    )
    sample = (
        distinct_vectors.filter(is_candidate)
        .orderBy("digest.b")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    # Use the median dimension so that one outlier cannot force all other vectors to be padded.
    points = _normalize_vectors(
        vectors, int(np.median(vectors.value_lengths().to_numpy()))
    )
    return spherical_k_means(points, n_cells, params)


def _assign_cells(distinct_vectors: DataFrame, params: VectorDedupParams) -> DataFrame:
    """Add each vector's nearest cell (``home``), all its target ``cells`` and a ``central`` flag.

    If two linked vectors have different home cells, the cell boundary passes between them, so one
    of them is within half their distance of that boundary. A vector is central if its angle to
    its centroid is at most half the threshold angle.
    """
    broadcast_centroids = distinct_vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_vectors, params)
    )
    margin = params.border_width * math.sqrt(2 - 2 * params.min_cosine) / 2
    min_central_cosine = math.sqrt((1 + params.min_cosine) / 2)

    def assign_batch(vectors: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        centroids = broadcast_centroids.value
        for chunk in _iter_row_chunks(len(vectors), max(centroids.shape)):
            cosines = (
                _normalize_vectors(vectors[chunk], centroids.shape[1]) @ centroids.T
            )
            home_cells = cosines.argmax(axis=1)
            max_cosines = cosines.max(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
            )
            is_within_margin = (
                max_cosines[:, None] - cosines
                <= margin * centroid_distances + _TOLERANCE
            )
            offsets = lengths_to_offsets(is_within_margin.sum(axis=1))
            cells = np.nonzero(is_within_margin)[1]
            yield {
                "home": home_cells,
                "cells": pa.ListArray.from_arrays(offsets.astype(np.int32), cells),
                "central": max_cosines >= min_central_cosine + _TOLERANCE,
            }

    output_schema = "home bigint, cells array<bigint>, central boolean"
    return materialize_table(
        annotate(distinct_vectors, F.col("vector"), output_schema, assign_batch)
    )


def _compare_in_cells(assignments: DataFrame, params: VectorDedupParams) -> DataFrame:
    """Return partial ``links`` counts per vector, each with an ``anchor`` in the same component.

    A cell's central vectors are all linked to each other, so those links are counted without
    comparison. The remaining comparisons are split up by hashing vectors into blocks. Each pair of
    blocks forms a tile that is processed by a single task.
    """
    cell_members = assignments.withColumns(
        {"width": F.size("vector"), "cell": F.explode("cells")}
    )
    cell_members = cell_members.withColumn(
        "central", F.col("central") & (F.col("cell") == F.col("home"))
    )
    is_central = F.col("central")
    cell_stats = cell_members.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.ceil(F.count_if(~is_central) / params.block_rows).alias("outer_blocks"),
        F.ceil(F.count_if(is_central) / params.block_rows).alias("central_blocks"),
        F.sum(F.when(is_central, F.col("copies"))).alias("central_copies"),
        F.min(F.when(is_central, F.col("item_id"))).alias("anchor"),
    )
    cell_members = lookup_join(
        cell_members,
        broadcast_if_small(materialize_table(cell_stats)),
        _CELL_KEY_COLUMNS,
    )
    n_central_links = F.col("central_copies") - F.col("copies")
    central_matches = cell_members.filter(is_central & (n_central_links > 0)).select(
        "digest", "item_id", "anchor", n_central_links.alias("links")
    )

    outer_blocks = F.col("outer_blocks")
    central_blocks = F.col("central_blocks")
    row_hash = F.col("digest.a")
    block = F.when(
        is_central, outer_blocks + F.pmod(row_hash, central_blocks)
    ).otherwise(F.pmod(row_hash, outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_central, outer_blocks).otherwise(outer_blocks + central_blocks) - 1,
    )
    tiles = (
        cell_members.filter(outer_blocks > 0)
        .withColumns({"block": block, "partner": F.explode(paired_blocks)})
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_keys = [*_CELL_KEY_COLUMNS, "low", "high"]
    tiles = tiles.select(
        *tile_keys, "block", "digest", "item_id", "copies", "home", "cells", "vector"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, params.min_cosine)

    output_schema = "digest struct<a: bigint, b: bigint>, item_id bigint, anchor bigint, links bigint"
    return (
        spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare, output_schema)
        .unionByName(central_matches)
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare two blocks, or one with itself, and return one row per vector that has links."""
    cell, width, low, high = (
        tile[name][0].as_py() for name in ("cell", "width", "low", "high")
    )
    blocks, copies, home_cells = (
        tile[name].to_numpy() for name in ("block", "copies", "home")
    )
    points = _normalize_vectors(tile["vector"].combine_chunks(), width)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    # Count each pair once, in the home cell of one of its vectors. If the pair occurs in both home
    # cells, use the one with the lower id.
    cells = tile["cells"].combine_chunks()
    replica_rows = cells.value_parent_indices().to_numpy()
    replica_cells = cells.flatten().to_numpy()
    unique_homes, home_indices = np.unique(home_cells, return_inverse=True)
    is_lower_home = np.isin(replica_cells, unique_homes) & (replica_cells < cell)
    owns_pair = np.repeat((home_cells == cell)[:, None], len(unique_homes), axis=1)
    owns_pair[
        replica_rows[is_lower_home],
        np.searchsorted(unique_homes, replica_cells[is_lower_home]),
    ] = False

    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    right_matrix = points[right].T
    for chunk in _iter_row_chunks(len(left), len(right)):
        rows, columns = np.nonzero(points[left[chunk]] @ right_matrix >= min_cosine)
        a, b = left[chunk][rows], right[columns]
        should_count = owns_pair[a, home_indices[b]] | owns_pair[b, home_indices[a]]
        should_count &= (low != high) | (a < b)
        edges = np.array([a[should_count], b[should_count]])
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
        roots = union_find(roots, edges)
    match_columns = {"anchor": tile["item_id"].take(roots), "links": link_counts}
    return pa.table(
        {name: tile[name] for name in ("digest", "item_id")} | match_columns
    ).filter(link_counts > 0)


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize valid vectors, then truncate or zero-pad them to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the maximum absolute value first to avoid overflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width))
    columns = ranges(0, lengths)
    in_bounds = columns < width
    matrix[owners(lengths)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _iter_row_chunks(rows: int, columns: int) -> Iterator[slice]:
    """Yield row slices small enough for their products with all columns to fit in memory."""
    chunk_size = max(1, _MAX_PRODUCTS_PER_CHUNK // max(columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))
