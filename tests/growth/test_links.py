"""Test map-side pruning of low-similarity pairs at any item count, and compressed link shuffles."""

import math
import random

from nearshelf import Model, ModelParams
from nearshelf.operators import floors, similarity, stripes
from tests.support import brute_force
from tests.support.frames import assert_same_rows, make_df
from tests.support.logs import make_clustered_log
from tests.support.shuffles import measuring_shuffles


def test_prunes_low_similarity_pairs_when_items_exceed_slots(spark, monkeypatch):
    rng = random.Random(0)
    log = [
        (user, item, 1.0) for user in range(300) for item in rng.sample(range(200), 20)
    ]
    log += [(user, 1_000 + 3 * user + n, 1.0) for user in range(300) for n in range(3)]
    with measuring_shuffles(spark) as baseline_metrics:
        expected = similarity.item_cosines(make_df(spark, log)).toArrow()
    monkeypatch.setattr(floors, "MAX_SLOTS", 211)
    with measuring_shuffles(spark) as limited_slot_metrics:
        actual = similarity.item_cosines(make_df(spark, log)).toArrow()
    assert_same_rows(actual, expected)
    assert limited_slot_metrics.rows < 1.2 * baseline_metrics.rows


def test_similar_pair_is_shuffled_as_a_row_only_once(spark, monkeypatch):
    monkeypatch.setattr(stripes, "ROWS_PER_SALT", 5)
    log = make_clustered_log(3, users=3, items=100, items_per_user=100)
    log += [(user, -1, 5.0) for user in range(9)]
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = similarity.item_similarities(make_df(spark, log)).toArrow()
    assert_same_rows(actual, brute_force.neighbours(log))
    assert shuffle_metrics.rows < 1.5 * len(brute_force.cosines(log))


def test_compressed_links_match_row_ranking_for_ties_zeros_and_overflows(spark):
    pairs = [(1, 2, 0.5), (1, 3, 0.5 + 1e-12), (1, 4, 0.5), (5, 6, 0.0), (5, 7, -0.25)]
    pairs += [(8, 9, math.nan), (8, 10, math.inf), (8, 11, 1.0)]
    pairs = make_df(spark, pairs, "item_a int, item_b int, cosine double")
    model = Model.from_pairs(ModelParams(max_neighbours=2), make_df(spark, []), pairs)
    expected = similarity.neighbour_lists(pairs, 2)
    assert model.neighbours.dtypes == expected.dtypes
    assert_same_rows(model.neighbours, expected)
