"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from nearshelf.graph.components import union_find
from nearshelf.llm.arrays import (
    lengths_to_offsets,
    owners,
    ranges,
    find_run_starts,
    stable_argsort,
)

# Edge key = parent index * stride + the child's Hamming distance from the parent.
_EDGE_KEY_STRIDE = 256
_VISITS_AT_ONCE = 50_000
# Query batches start at this size and grow by 25% each iteration.
_INITIAL_BATCH_SIZE = 8


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per key. Roots are stored first; edge i points to the i-th non-root node."""

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray


def build_forest(keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build the trees for all keys together, one level at a time.

    Among fingerprints at the same distance from a parent, the first becomes the child for that
    distance and the rest are inserted into its subtree.
    """
    pending = np.arange(len(keys))
    slots = np.unique(keys, return_inverse=True)[1]
    nodes = [pending[:0]]
    edges = [pending[:0]]
    num_nodes = 0
    while len(pending):
        order = stable_argsort(slots)
        pending, slots = pending[order], slots[order]
        run_starts = find_run_starts(slots)
        if num_nodes:
            edges.append(slots[run_starts])
        nodes.append(pending[run_starts])
        parents = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(slots)) - 1
        )
        pending = np.delete(pending, run_starts)
        distances = hamming_distance(
            fingerprints[pending], fingerprints[nodes[-1][parents]]
        )
        slots = (num_nodes + parents) * _EDGE_KEY_STRIDE + distances
        num_nodes += len(run_starts)
    order = np.concatenate(nodes)
    return BKForest(keys[order], fingerprints[order], np.concatenate(edges))


def search(
    forest: BKForest, keys: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, node) indices that share a key and are within ``radius``.

    From a node at Hamming distance d, a query follows only the edges from d - radius to d + radius.
    By the triangle inequality, no other subtree can contain a match.
    """
    root_keys = forest.keys[: len(forest.keys) - len(forest.edges)]
    queries = np.flatnonzero(np.isin(keys, root_keys))
    stack = [(queries, np.searchsorted(root_keys, keys[queries]))]
    while stack:
        queries, nodes = stack.pop()
        if len(queries) > _VISITS_AT_ONCE:
            stack.append((queries[_VISITS_AT_ONCE:], nodes[_VISITS_AT_ONCE:]))
            queries = queries[:_VISITS_AT_ONCE]
            nodes = nodes[:_VISITS_AT_ONCE]
        distances = hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        yield queries[distances <= radius], nodes[distances <= radius]
        edge_keys = nodes * _EDGE_KEY_STRIDE + distances
        starts = np.searchsorted(forest.edges, edge_keys - radius)
        counts = np.searchsorted(forest.edges, edge_keys + radius, "right") - starts
        if counts.any():
            stack.append(
                (np.repeat(queries, counts), len(root_keys) + ranges(starts, counts))
            )


def find_match_components(
    forests: Sequence[BKForest], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root fingerprint and its root, the smallest in its connected component.

    A single forest is matched against itself, and multiple forests against each other. In a large
    cluster of near-duplicates, every query would visit most other members. To avoid this, queries
    run in order of distance from their key's hub, and those already connected to it are skipped.
    This does not affect the result: two skipped members are already connected, and any other match
    is found from its other endpoint.
    """
    keys = np.concatenate([forest.keys for forest in forests])
    fingerprints = np.concatenate([forest.fingerprints for forest in forests])
    sizes = np.array([len(forest.keys) for forest in forests])
    forest_ids = owners(sizes)
    offsets = lengths_to_offsets(sizes)
    hubs = _find_hub_indices(keys, fingerprints)
    uniques, codes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(uniques))
    batch_size = _INITIAL_BATCH_SIZE
    pending = stable_argsort(hamming_distance(fingerprints, fingerprints[hubs]))
    while len(pending := pending[roots[codes[pending]] != roots[codes[hubs[pending]]]]):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = batch_size + batch_size // 4
        for forest_id, forest in enumerate(forests):
            queries = (
                batch if len(forests) == 1 else batch[forest_ids[batch] != forest_id]
            )
            for query, node in search(
                forest, keys[queries], fingerprints[queries], radius
            ):
                roots = union_find(
                    roots, codes[np.array([queries[query], offsets[forest_id] + node])]
                )
    is_non_root = roots != np.arange(len(uniques))
    return uniques[is_non_root], uniques[roots[is_non_root]]


def _find_hub_indices(keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of each entry's hub, the fingerprint nearest its key's bitwise majority."""
    _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    majority = np.zeros(len(sizes), np.int64)
    for bit in range(64):
        votes = np.bincount(group_ids, fingerprints >> bit & 1)
        majority |= (2 * votes > sizes).astype(np.int64) << bit
    order = stable_argsort(
        group_ids * _EDGE_KEY_STRIDE
        + hamming_distance(fingerprints, majority[group_ids])
    )
    return order[lengths_to_offsets(sizes)[group_ids]]
