"""Find users with near-duplicate sets of liked items, using MinHash LSH and exact verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numeric import salt_bucket_count, salt_bucket_id
from nearshelf.operators.filters import distinct_positive_pairs
from nearshelf.operators.joins import lookup_join, spread
from nearshelf.operators.pairs import pack_tiles, build_partner_lists, explode_pairs
from nearshelf.sources.scratch import materialize

# Sets larger than this are salted so that their hashing is split across tasks.
ITEMS_PER_BUCKET = 20_000


def lookalike_users(
    interactions: DataFrame,
    min_items: int,
    min_jaccard: float,
    num_bands: int = 32,
    rows_per_band: int = 8,
) -> DataFrame:
    """Find similar pairs ``user_a < user_b`` with their exact ``shared_items`` and ``jaccard``.

    A pair with similarity j is found with probability 1 - (1 - j**rows_per_band)**num_bands, or
    99.7% at 0.8 with the defaults. Identical sets are always found: they are deduplicated by
    fingerprint and searched once, so a large group of duplicates costs only its output rows.
    """
    likes = materialize(distinct_positive_pairs(interactions))
    members = materialize(_group_identical_sets(likes, min_items))
    representatives = members.filter(F.col("user_id") == F.col("set_id"))
    sets = materialize(
        lookup_join(likes, representatives, ["user_id"]).select(
            "set_id", "size", "item_id"
        )
    )
    near_matches = _verify_candidates(
        _find_lsh_candidates(sets, num_bands, rows_per_band), sets, min_jaccard
    )
    for side in "ab":
        set_users = members.select("set_id", "user_id").toDF(
            f"set_{side}", f"user_{side}"
        )
        near_matches = lookup_join(
            spread(near_matches, *near_matches.columns), set_users, [f"set_{side}"]
        )

    duplicates = members.filter(F.col("owners") > 1)
    exact_matches = explode_pairs(
        build_partner_lists(
            pack_tiles(duplicates, ["set_id", "size"], ["user_id"], "owners")
        )
    )
    return near_matches.select(
        F.least("user_a", "user_b").alias("user_a"),
        F.greatest("user_a", "user_b").alias("user_b"),
        "shared_items",
        "jaccard",
    ).union(exact_matches.select("a.user_id", "b.user_id", "size", F.lit(1.0)))


def _group_identical_sets(likes: DataFrame, min_items: int) -> DataFrame:
    """Return each user's set ``size``, its user count (``owners``) and min user id (``set_id``)."""
    hash_aggs = [
        F.bit_xor(F.xxhash64("item_id", F.lit(name))).alias(name)
        for name in ("high", "low")
    ]
    fingerprint_cols = ["size", "high", "low"]
    users = (
        likes.groupBy("user_id")
        .agg(F.count("*").alias("size"), *hash_aggs)
        .filter(F.col("size") >= min_items)
    )
    groups = users.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("set_id"), F.count("*").alias("owners")
    )
    return lookup_join(users, groups, fingerprint_cols).select(
        "user_id", "set_id", "size", "owners"
    )


def _find_lsh_candidates(
    sets: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Find pairs of sets whose MinHash values match in every row of at least one band.

    Each set's items are co-located first so that its MinHash values are aggregated map-side.
    """
    minhashes = [
        F.min(F.xxhash64("item_id", "band", F.lit(row))) for row in range(rows_per_band)
    ]
    salt = salt_bucket_id(salt_bucket_count("size", ITEMS_PER_BUCKET), "item_id")
    signatures = materialize(
        spread(sets, "set_id", salt)
        .sortWithinPartitions("set_id")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
    )
    shared_buckets = signatures.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = lookup_join(signatures, shared_buckets, ["bucket"])
    tiles = pack_tiles(collisions, ["bucket"], ["set_id", "size"], "count")
    candidates = explode_pairs(build_partner_lists(tiles)).select(
        "a.set_id", "a.size", "b.set_id", "b.size"
    )
    return candidates.toDF("set_a", "size_a", "set_b", "size_b").distinct()


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, using joins so no set must fit in an array."""
    items = sets.select("set_id", "item_id")
    set_a_items = lookup_join(candidates, items.toDF("set_a", "item_id"), ["set_a"])
    shared_count = F.col("shared_items")
    return (
        lookup_join(
            set_a_items, items.toDF("set_b", "item_id"), ["set_b", "item_id"], "semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_items"))
        .withColumn(
            "jaccard", shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .drop("size_a", "size_b")
    )
