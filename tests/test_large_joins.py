"""Test that tables too large to broadcast are not shuffled once per referencing row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearshelf import Model, ModelParams
from nearshelf.functions import numeric
from nearshelf.graph.walks import find_related_items
from nearshelf.learning.ridge import fit_neighbour_weights
from nearshelf.operators import (
    parcels,
    preferences,
    ratings,
    shared_lists,
    similarity,
    stripes,
)
from nearshelf.operators.filters import active_ratings
from nearshelf.operators.shared_lists import explode_arrays
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import as_tuples, assert_same_rows, make_df
from tests.support.shuffles import measuring_shuffles


@pytest.fixture(autouse=True)
def without_broadcasts(set_conf):
    """Disable automatic broadcast joins to simulate large tables."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_large_id_log(num_users, num_items, items_per_user):
    """Generate random ratings for items with five-byte IDs."""
    rng = random.Random(0)
    ids = rng.sample(range(2**38), num_items)
    user_items = ((user, rng.sample(ids, items_per_user)) for user in range(num_users))
    return [
        (user, item, float(rng.randint(1, 5)))
        for user, items in user_items
        for item in items
    ]


def test_numpy_xxhash64_matches_spark(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 123_456_789_012]
    hashes = (F.xxhash64("id", F.lit(position)) for position in range(3))
    expected_df = make_df(spark, zip(ids), "id bigint").select(*hashes)
    assert_same_rows(
        numeric.xxhash64_by_position(np.array(ids), 3).tolist(), expected_df
    )


@pytest.mark.parametrize("most", [3, 2_000])
def test_materialized_ratings_match_active_ratings(spark, odd_dir, monkeypatch, most):
    monkeypatch.setattr(ratings, "MAX_ROWS_KEPT_TOGETHER", most)
    monkeypatch.setattr(parcels, "ENTRIES_PER_TASK", 50)
    log_df = read_table(spark, odd_dir, "interactions").select(
        "user_id", "item_id", "score"
    )
    zeros_df = make_df(spark, [(-7, 1, 0.0), (-7, 1, -0.0), (-7, 2, 1.0), (-7, 2, 1.0)])
    log_df = log_df.union(zeros_df).repartition(4)
    params = ModelParams(max_user_prefs=12)
    assert_same_rows(
        ratings.materialize_ratings(log_df, params), active_ratings(log_df, params)
    )


def test_materialize_ratings_shuffles_far_fewer_rows_than_it_stores(spark):
    with measuring_shuffles(spark) as shuffle_metrics:
        ratings_df = ratings.materialize_ratings(
            make_df(spark, make_large_id_log(500, 200, 40))
        )
    assert shuffle_metrics.rows < ratings_df.count() / 10


def random_neighbours(spark, log, count):
    """Generate ``count`` random neighbours per item in the log, in descending similarity order."""
    rng = random.Random(1)
    items = sorted({item for _, item, _ in log})
    rows = [
        (item, rank, neighbour, 1 / (rank + rng.random()))
        for item in items
        for rank, neighbour in enumerate(
            rng.sample([i for i in items if i != item], count), 1
        )
    ]
    return make_df(
        spark, rows, "item_id long, rank int, similar_item_id long, similarity double"
    )


def test_neighbour_lists_are_not_shuffled_per_user(spark):
    log = make_large_id_log(2_000, 300, 20)
    lists_df = materialize_table(
        similarity.pack_neighbours(random_neighbours(spark, log, 30))
    )
    model = Model(
        ModelParams(), materialize_table(active_ratings(make_df(spark, log))), lists_df
    )
    with measuring_shuffles(spark) as shuffle_metrics:
        assert model.recommendations.toArrow().num_rows == 2_000 * 100
    assert shuffle_metrics.rows < 1.5 * len(log)


def test_reduce_with_lists_matches_spark_join_without_splitting_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_lists, "ENTRIES_PER_BLOCK", 30)
    monkeypatch.setattr(parcels, "ENTRIES_PER_TASK", 4)
    keys = [
        (owner, key) for owner in (None, *range(9)) for key in (1, 1, 2, 3, 4, None)
    ]
    keys_df = make_df(spark, keys, "owner int, key int")
    lists = [(1, [1.0, None]), (2, [2.0]), (2, [4.0]), (3, None), (None, [8.0])]
    lists = make_df(spark, lists, "key bigint, value array<double>")

    def sum_by_owner(joined):
        exploded = explode_arrays(joined, ["value"])
        return exploded.group_by("owner").aggregate([("value", "sum")])

    schema = "owner int, value_sum double"
    actual_df = shared_lists.reduce_with_lists(
        keys_df, "owner", lists, 90, sum_by_owner, schema
    )
    exploded_df = keys_df.join(lists, "key").select("owner", F.explode("value"))
    assert_same_rows(actual_df, exploded_df.groupBy("owner").sum("col"))


def test_sorted_arrays_round_trip_through_delta_encoding(spark):
    rows = [
        (1, [-(2**63), 0, 2**63 - 1]),
        (2, []),
        (3, [5]),
        (4, [2**63 - 2, 2**63 - 1]),
    ]
    schema = "key int, numbers array<bigint>"
    actual_df = parcels.reduce_by(
        make_df(spark, rows, schema),
        ["key"],
        6,
        lambda t: t,
        schema,
        None,
        False,
        ["numbers"],
    )
    assert_same_rows(actual_df, rows)


def test_paired_items_are_shuffled_as_sorted_dense_indices(spark, monkeypatch):
    log, captured = make_large_id_log(30, 100, 10), []

    def spy_reduce_by(df, *args, **kwargs):
        captured.extend(item_indices for *_, item_indices, _ in as_tuples(df))
        return parcels.reduce_by(df, *args, **kwargs)

    monkeypatch.setattr(stripes, "reduce_by", spy_reduce_by)
    actual_df = similarity.item_cosines(make_df(spark, log)).drop("dot")
    assert_same_rows(actual_df, brute_force.cosines(log))
    assert captured and all(
        list(ids) == sorted(ids) and ids[-1] < 100 for ids in captured
    )


def test_current_scores_shuffles_log_at_most_once(spark, odd_dir):
    log_df = materialize_table(read_table(spark, odd_dir, "interactions"))
    upserts_df = preferences.interactions_to_upserts(log_df, latest_only=False)
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = preferences.current_scores(upserts_df).drop("change_id").toArrow()
    assert_same_rows(actual, preferences.latest_scores(log_df).drop("occurred_at"))
    assert shuffle_metrics.rows <= log_df.count()


def test_single_block_random_walks_shuffle_less_than_one_byte_per_path(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "MIN_ENTRIES_PER_TASK", 1_000_000)
    neighbours_df = random_neighbours(spark, make_large_id_log(1, 200, 200), 20)
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = as_tuples(find_related_items(neighbours_df, steps=3, count=5))
    edges = as_tuples(neighbours_df)
    index = {item: n for n, item in enumerate({edge[0] for edge in edges})}
    transition = np.zeros((200, 200))
    for item, _, neighbour, weight in edges:
        transition[index[item], index[neighbour]] = weight
    transition /= transition.sum(axis=1, keepdims=True)
    mean_probs = (
        (transition + transition @ transition + transition @ transition @ transition)
        / 3
        * (1 - np.eye(200))
    )
    sorted_probs = -np.sort(-mean_probs)
    assert len(actual) == 200 * 5
    for item, rank, neighbour, _, score in actual:
        expected = [
            mean_probs[index[item], index[neighbour]],
            sorted_probs[index[item], rank - 1],
        ]
        assert [score, score] == pytest.approx(expected)
    assert shuffle_metrics.bytes < 200 * 20**3


def test_fitting_weights_does_not_shuffle_one_row_per_matrix_entry(spark):
    log = make_large_id_log(100, 80, 5)
    lists_df = materialize_table(
        similarity.pack_neighbours(random_neighbours(spark, log, 70))
    )
    ratings_df = materialize_table(active_ratings(make_df(spark, log)))
    with measuring_shuffles(spark) as shuffle_metrics:
        weights = fit_neighbour_weights(ratings_df, lists_df, penalty=10.0).toArrow()
    assert weights.num_rows == lists_df.count() * 70
    assert shuffle_metrics.rows < weights.num_rows * 70 / 2
