"""Test that few offers beyond the top-ranked are shuffled to the sequential allocation task."""

from nearshelf.graph import allocation
from tests.support.frames import assert_same_rows, make_df
from tests.support.shuffles import measuring_shuffles


def test_partitions_do_not_each_shuffle_their_full_top_k_offers(spark, monkeypatch):
    monkeypatch.setattr(allocation, "OFFERS_IN_SEQUENCE", 4_000)
    exprs = ["id div 200 AS user_id", "id % 200 AS item_id", "2 + sin(id) AS score"]
    offers = spark.range(0, 40_000, 1, 8).selectExpr(
        *exprs, "1 AS user_room", "1 AS item_room"
    )
    with measuring_shuffles(spark) as shuffle_metrics:
        allocated = allocation._get_guaranteed_offers(
            offers, {"user_id": 1, "item_id": 1}
        ).collect()
    assert len(allocated) > 150
    assert shuffle_metrics.rows < 3 * 4_000


def test_offers_tied_at_score_threshold_are_allocated_in_order(spark, monkeypatch):
    monkeypatch.setattr(allocation, "OFFERS_IN_SEQUENCE", 10)
    offers = make_df(
        spark, [(user, item, 0.1) for user in range(4) for item in range(4)]
    )
    allocated = allocation.allocate_offers(offers, per_user=1, per_item=1)
    assert_same_rows(allocated.drop("score"), [(user, 1, user) for user in range(4)])
