"""Test the nightly release and capacity-constrained offer allocation."""

import random
from collections import Counter

import pytest
from nearshelf.graph import allocation
from nearshelf.jobs import release
from tests.support.frames import assert_same_rows, make_df


def reference_greedy_allocation(offers, per_user, per_item):
    user_counts, item_counts = Counter(), Counter()
    for user, item, score in sorted(offers, key=lambda offer: (-offer[2], *offer[:2])):
        if score > 0 and user_counts[user] < per_user and item_counts[item] < per_item:
            user_counts[user] += 1
            item_counts[item] += 1
            yield user, user_counts[user], item, score


@pytest.mark.parametrize(("per_user", "per_item"), [(1, 1), (3, 10)])
def test_allocation_matches_sequential_greedy_reference(
    spark, monkeypatch, per_user, per_item
):
    monkeypatch.setattr(allocation, "OFFERS_IN_SEQUENCE", 120)
    rng = random.Random(1)
    pairs = [(user, item) for user in range(80) for item in rng.sample(range(25), 12)]
    offers = [(*pair, float(rng.randint(-1, 4))) for pair in pairs]
    # Add a dependency chain: whether each offer is allocated depends on the previous one.
    offers += [(100 + n // 2, 100 + (n + 1) // 2, 1 - n / 1000) for n in range(200)]
    offers_df = make_df(spark, offers, "user_id bigint, item_id bigint, score double")
    allocated_df = allocation.allocate_offers(offers_df, per_user, per_item)
    assert_same_rows(
        allocated_df, list(reference_greedy_allocation(offers, per_user, per_item))
    )


def test_allocation_rejects_limits_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        allocation.allocate_offers(make_df(spark, []), per_user=0, per_item=1)
