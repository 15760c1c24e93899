"""Test that scoring shuffles only the neighbour lists it needs and co-locates their users."""

import random

from nearshelf import ModelParams
from nearshelf.operators import joins, shared_lists
from nearshelf.operators.filters import active_ratings
from nearshelf.operators.recommend import recommend
from nearshelf.sources.scratch import materialize_table
from tests.support.frames import assert_same_rows, make_df
from tests.support.logs import make_clustered_log
from tests.support.shuffles import measuring_shuffles

LIST_BYTES = 30 * 9


def measure_list_replication(spark, set_conf, monkeypatch, log, params):
    """Assert that shuffle and broadcast scoring match, and return the list replication factor."""
    rng = random.Random(2)
    items = sorted({item for _, item, _ in log})
    neighbours = [
        (item, [(other, rng.random()) for other in rng.sample(items, 30)])
        for item in items
    ]
    neighbours = make_df(
        spark,
        neighbours,
        "item_id long, entries array<struct<item_id long, weight double>>",
    )
    ratings = materialize_table(active_ratings(make_df(spark, log)))
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "0"})
    expected = recommend(ratings, neighbours, params, unseen_only=True).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(shared_lists, "ENTRIES_PER_BLOCK", len(log))
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = recommend(ratings, neighbours, params, unseen_only=True).toArrow()
    assert_same_rows(actual, expected)
    return shuffle_metrics.bytes / (len(items) * LIST_BYTES)


def test_skips_neighbour_lookup_for_exclusion_only_items(spark, set_conf, monkeypatch):
    log = make_clustered_log(1, users=400, items=3_000, items_per_user=30)
    params = ModelParams(num_recommendations=2, profile_size=1)
    assert measure_list_replication(spark, set_conf, monkeypatch, log, params) < 3


def test_users_with_same_items_share_neighbour_lists(spark, set_conf, monkeypatch):
    log = make_clustered_log(100) + [(user, -1, 1.0) for user in range(100 * 30)]
    params = ModelParams(num_recommendations=2)
    assert measure_list_replication(spark, set_conf, monkeypatch, log, params) < 8
