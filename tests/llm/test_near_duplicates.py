"""Tests for SimHash and embedding near-deduplication against brute-force pairwise comparison."""

from itertools import combinations
from unittest import mock

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from nearshelf.llm import bk_forest, embedding_dedup, queries
from nearshelf.llm.embedding_dedup import VectorDedupParams, find_near_duplicate_vectors
from nearshelf.llm.simhash import (
    SimHashParams,
    drop_near_duplicates,
    build_key_masks,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    split_lowercase_words,
    prose,
)
from tests.support.frames import assert_same_rows, make_df, read_table_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(adjacency):
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def simhash_groups(texts):
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    return fingerprints, reference_component_labels(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )


def make_near_duplicate_chain(seed, steps):
    """Yield a chain of near-duplicate texts, each differing from the previous one by one word."""
    words = prose(seed, 400).split()
    rng = np.random.default_rng(seed)
    for step in range(steps):
        words[rng.integers(len(words))] = f"edit{step}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 3, 12])
def test_bk_forest_search_matches_brute_force_per_key(monkeypatch, radius):
    monkeypatch.setattr(bk_forest, "_VISITS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**13), 2**13, 700) << 50
    keys = rng.integers(-2, 2, 700)
    forest = bk_forest.build_forest(keys[:500], fingerprints[:500])
    keys[-9:] = 77
    matches = bk_forest.search(forest, keys, fingerprints, radius)
    actual = sorted(pair for probes, nodes in matches for pair in zip(probes, nodes))
    within_radius = (
        bk_forest.hamming_distance(fingerprints[:, None], forest.fingerprints) <= radius
    )
    assert actual == list(
        zip(*np.nonzero(within_radius & (keys[:, None] == forest.keys)))
    )


def make_fingerprint_cluster(size, flips, seed):
    """Return shuffled, distinct fingerprints that differ from a shared centre in a few of 24 bits."""
    rng = np.random.default_rng(seed)
    flip_masks = (rng.random((size, 24)) < flips / 24) @ (1 << np.arange(40, 64))
    return rng.permutation(np.unique(flip_masks ^ rng.integers(2**63)))


@pytest.mark.parametrize("parts", [1, 2])
@pytest.mark.parametrize("flips", [2, 5, 7])
def test_components_with_hub_pruning_match_brute_force(flips, parts):
    fingerprints = np.concatenate(
        [make_fingerprint_cluster(400, flips, seed) for seed in range(3)]
    )
    keys, shard_ids = (
        np.arange(len(fingerprints)) % 3 // 2,
        np.arange(len(fingerprints)) % parts,
    )
    forests = [
        bk_forest.build_forest(keys[shard_ids == n], fingerprints[shard_ids == n])
        for n in range(parts)
    ]
    keys, shard_ids, fingerprints = (
        column[np.argsort(fingerprints)] for column in (keys, shard_ids, fingerprints)
    )
    adjacency = (
        bk_forest.hamming_distance(fingerprints[:, None], fingerprints) <= 3
    ) & (keys[:, None] == keys)
    roots = fingerprints[
        reference_component_labels(
            adjacency & ((shard_ids[:, None] != shard_ids) | (parts == 1))
        )
    ]
    expected = [(node, root) for node, root in zip(fingerprints, roots) if node != root]
    assert (
        expected and list(zip(*bk_forest.find_match_components(forests, 3))) == expected
    )


def test_dense_cluster_requires_few_probes():
    fingerprints = make_fingerprint_cluster(20_000, 3, seed=0)
    with mock.patch.object(bk_forest, "search", wraps=bk_forest.search) as search_spy:
        bk_forest.find_match_components(
            [bk_forest.build_forest(0 * fingerprints, fingerprints)], 3
        )
    assert (
        sum(len(call.args[1]) for call in search_spy.call_args_list)
        < len(fingerprints) / 5
    )


@pytest.mark.parametrize(("size", "tables"), [(10**6, 4), (10**10, 10), (10**12, 20)])
def test_three_bit_flips_leave_at_least_one_key_unchanged(size, tables):
    masks = build_key_masks(size, 3)
    assert len(masks) == tables
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_nodes", "broadcast"), [(50_000, "10m"), (12, "10m"), (12, "-1")]
)
def test_simhash_groups_match_brute_force(spark, set_conf, shard_nodes, broadcast):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    texts = [
        *make_near_duplicate_chain(1, 60),
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
    ]
    texts += [*[prose(3)] * 40, LONG_TEXT]
    fingerprints, groups = simhash_groups(texts)
    assert len(set(groups[:60])) < len(set(fingerprints[:60])) - 10
    result_df = find_near_duplicate_groups(
        documents(spark, texts), SimHashParams(shard_nodes=shard_nodes)
    )
    assert collect_sorted(result_df) == [
        (doc_id, fingerprints.view(np.int64)[doc_id], group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    first, second = prose(1), prose(2)
    expected = [
        (1, first, "a", 0),
        (3, second, None, 0),
        (None, first, "d", 0),
        (7, None, "e", 0),
    ]
    duplicates = [(2, first.upper(), "b", 0), (3, second, None, 0), (8, " ", "f", 0)]
    docs = make_df(
        spark, duplicates + expected, "doc_id bigint, text string, id string, kept int"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_simhash_query_formats_fingerprints_as_hex(spark, shop_dir):
    ids, texts = zip(*sorted(read_table_rows(shop_dir, "documents", "doc_id", "text")))
    fingerprints, groups = simhash_groups(texts)
    actual = collect_sorted(
        queries.simhash_near_duplicates(spark, shop_dir).drop("kept")
    )
    assert actual == [
        (doc_id, f"{bits:016x}", ids[group])
        for doc_id, bits, group in zip(ids, fingerprints, groups)
    ]


def clustered_vectors():
    """Return labelled vectors: random points, a chain, a loose and a tight cluster, and duplicates."""
    rng = np.random.default_rng(2)
    angles = np.linspace(0, 3, 25)
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 3)])
    clusters = [
        rng.normal(size=5) + rng.normal(size=(200, 5)) * std for std in (0.2, 0.02)
    ]
    vectors = np.vstack([rng.normal(size=(600, 5)), chain, *clusters])
    vectors = np.vstack([vectors, vectors[:40], np.tile(vectors[700], (90, 1))])
    labels = rng.integers(0, 2, len(vectors))
    labels[600:625] = 0
    return vectors, labels


@pytest.mark.parametrize("shape", [{}, {"cells": 40}, {"cells": 5, "block_rows": 40}])
def test_vector_links_match_brute_force_for_any_cell_config(spark, shape):
    vectors, labels = clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    df = make_df(
        spark,
        list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        df, VectorDedupParams(**shape), group_col="label"
    )
    assert collect_sorted(result_df, "vec_id") == [
        (vec_id, adjacency[vec_id].sum() - 1, group, vec_id == group)
        for vec_id, group in enumerate(reference_component_labels(adjacency))
    ]


def test_narrow_border_keeps_recall_high_in_high_dimensions(spark):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack([originals, originals + rng.normal(size=(1000, 64)) * 0.15])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    total_links = (unit_vectors @ unit_vectors.T >= 0.98).sum() - len(unit_vectors)
    df = make_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        df, VectorDedupParams(border_width=0.2, cells=50)
    )
    assert (
        0.98 * total_links <= result_df.agg(F.sum("n_links")).first()[0] <= total_links
    )


def test_near_duplicate_cluster_gets_one_centroid():
    cluster = np.eye(8)[0] + np.random.default_rng(3).normal(size=(300, 8)) * 0.01
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    assert len(embedding_dedup.spherical_k_means(cluster, 10, VectorDedupParams())) == 1


def test_dimension_outliers_match_each_other_without_widening_centroids(spark):
    regular = np.random.default_rng(4).normal(size=(200, 32)).tolist()
    outliers = [[0.0] * 32 + [value] * 200_000 for value in (1.0, 2.0)] + [[1.0], [3.0]]
    df = make_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(regular + outliers)],
        VECTORS_SCHEMA,
    )
    k_means_spy = mock.Mock(wraps=embedding_dedup.spherical_k_means)
    with mock.patch.object(embedding_dedup, "spherical_k_means", k_means_spy):
        result_df = find_near_duplicate_vectors(df, VectorDedupParams(cells=204))
    assert k_means_spy.call_args.args[0].shape == (204, 32)
    assert_same_rows(
        result_df.filter(~F.col("kept")), [(201, 1, 200, False), (203, 1, 202, False)]
    )


def test_invalid_and_edge_case_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0, -inf]]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid * 2)]
    unmatched += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    unmatched += [
        (23, [1.0, 0.0, 0.0], 1),
        (24, [0.979, 0.204], 1),
        (None, [1.0, 0.0], 1),
    ]
    matched = [
        *[(30, [1.0, 0.0], 1)] * 2,
        (31, [1e300, -0.0], 1),
        (32, [1e-300, 0.0], 1),
    ]
    df = make_df(spark, unmatched + matched, VECTORS_SCHEMA).withColumns(
        {"id": F.lit("x"), "kept": F.lit(0)}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in matched]
    assert_same_rows(find_near_duplicate_vectors(df, group_col="label"), expected)
