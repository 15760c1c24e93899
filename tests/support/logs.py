"""Synthetic interaction logs for tests."""

import random


def make_clustered_log(num_clusters, users=30, items=15, items_per_user=10):
    """Generate random ratings in disjoint clusters of ``users`` users and ``items`` items each."""
    rng = random.Random(0)
    return [
        (cluster * users + user, cluster * items + item, float(rng.randint(1, 5)))
        for cluster in range(num_clusters)
        for user in range(users)
        for item in rng.sample(range(items), items_per_user)
    ]
