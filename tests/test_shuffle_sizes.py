"""High fan-out steps shuffle few bytes per intermediate value and return correct results."""

import random
from functools import partial

import pytest

from nearshelf import Model, ModelParams, fit
from nearshelf.operators import parcels, recommend, variants
from nearshelf.operators.filters import active_ratings
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import assert_same_rows, make_df
from tests.support.shuffles import measuring_shuffles


@pytest.fixture(autouse=True)
def without_broadcasts(set_conf):
    """Disable automatic broadcast joins to simulate large tables."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def random_log(num_users, num_items, items_per_user):
    rng = random.Random(0)
    samples = (
        (user, rng.sample(range(num_items), items_per_user))
        for user in range(num_users)
    )
    return [
        (user, item, float(rng.randint(1, 5)))
        for user, items in samples
        for item in items
    ]


def test_reduce_by_preserves_all_entries_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ENTRIES_PER_TASK", 2)
    rows = [
        (-(2**63), True, [1.5, None]),
        (None, None, [float("inf")]),
        (7, False, None),
    ]
    df = make_df(
        spark, [*rows, (7, False, [])], "key bigint, flag boolean, value array<double>"
    )
    actual = parcels.reduce_by(
        df,
        ["key"],
        6,
        lambda entries: entries,
        "key bigint, flag boolean, value double",
    )
    assert_same_rows(
        actual, [(key, flag, v) for key, flag, values in rows for v in values or []]
    )


def to_large_id(number):
    """Map a number to a five-byte ID, matching the size of real IDs."""
    return number * 2_654_435_761 % 2**38


def test_similar_users_limits_shuffle_bytes_per_product(spark):
    rows = [
        (to_large_id(user), item, score)
        for item, user, score in random_log(300, 3_000, 60)
    ]
    with measuring_shuffles(spark) as metrics:
        actual = variants.similar_users(make_df(spark, rows)).toArrow()
    assert_same_rows(
        actual, brute_force.neighbours([(i, u, score) for u, i, score in rows])
    )
    assert metrics.bytes < 6 * 300 * 60 * 59 / 2


def test_user_based_recommendations_limit_shuffle_bytes_per_like(spark):
    rows = [
        (user, to_large_id(item), score)
        for user, item, score in random_log(1_000, 5_000, 40)
    ]
    edges = [
        (user, neighbour, 0.5) for user, neighbour, _ in random_log(1_000, 1_000, 30)
    ]
    neighbours = make_df(
        spark, edges, "user_id bigint, similar_user_id bigint, similarity double"
    )
    with measuring_shuffles(spark) as metrics:
        actual = variants.user_based_recommendations(
            make_df(spark, rows), neighbours, 3
        ).collect()
    assert len(actual) == 3_000
    assert metrics.bytes < 4.5 * len(edges) * 40


def model_with_lists(spark, num_users, num_items, items_per_user):
    """Build a model in which every item has 30 random neighbours."""
    rng = random.Random(2)
    item_lists = [
        (
            item,
            [
                (other, rng.randint(1, 8) / 8)
                for other in rng.sample(range(num_items), 30)
            ],
        )
        for item in range(num_items)
    ]
    schema = "item_id bigint, entries array<struct<item_id bigint, weight double>>"
    ratings = active_ratings(
        make_df(spark, random_log(num_users, num_items, items_per_user))
    )
    return Model(
        ModelParams(), materialize_table(ratings), make_df(spark, item_lists, schema)
    )


def test_scoring_without_broadcast_limits_shuffle_bytes_per_entry(spark):
    model = model_with_lists(spark, 600, 3_000, 20)
    with measuring_shuffles(spark) as metrics:
        assert model.recommendations.toArrow().num_rows == 600 * 100
    assert metrics.bytes < 8 * 600 * 20 * 30


@pytest.mark.parametrize(
    "params",
    [ModelParams(profile_size=5), ModelParams(min_cosine=-0.5, boolean_data=True)],
)
def test_shuffle_and_broadcast_scoring_match(spark, odd_dir, set_conf, params):
    model = fit(read_table(spark, odd_dir, "interactions"), params)
    steps = [
        recommend.candidate_scores,
        recommend.recommendation_candidates,
        recommend.recommendation_lists,
        partial(recommend.recommend, unseen_only=True),
    ]
    shuffle_results = [
        step(model.ratings, model.item_lists, params).toArrow() for step in steps
    ]
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    for step, actual in zip(steps, shuffle_results):
        assert actual.num_rows
        assert_same_rows(actual, step(model.ratings, model.item_lists, params))


def test_candidates_limit_shuffle_bytes_per_contribution(spark):
    model = model_with_lists(spark, 600, 3_000, 20)
    with measuring_shuffles(spark) as metrics:
        actual = recommend.recommendation_candidates(
            model.ratings, model.item_lists
        ).toArrow()
    assert metrics.bytes < 8 * actual.num_rows
