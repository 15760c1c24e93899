"""Test sketches, sampling and pruned similarity searches against exact results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from nearshelf.operators import pairs
from nearshelf.operators.lookalikes import lookalike_users
from nearshelf.operators.preferences import sample_items_per_user
from nearshelf.operators.reach import build_monthly_sketches, estimate_reach
from nearshelf.operators.strong_pairs import strong_item_pairs
from nearshelf.plans import quality, variants
from tests.support import brute_force
from tests.support.frames import as_tuples, assert_same_rows, make_df, read_table_rows

INVALID_ROWS = [
    (None, 1, 1.0),
    (1, None, 1.0),
    (1, 1, math.nan),
    (1, 2, math.inf),
    (1, 3, None),
]


def exact_cosines(rows, min_users):
    vectors = defaultdict(dict)
    for user, item, score in sorted(brute_force.usable(rows)):
        if score > 0:
            vectors[item][user] = score
    norms = {
        i: math.hypot(*vec.values())
        for i, vec in vectors.items()
        if len(vec) >= min_users
    }
    return {
        (a, b): sum(x * vectors[b].get(u, 0) for u, x in vectors[a].items())
        / (norms[a] * norms[b])
        for a, b in combinations(sorted(norms), 2)
    }


def assert_strong_pairs(result, reference):
    actual = {(a, b): cosine for a, b, cosine in as_tuples(result)}
    expected = {
        pair: cosine for pair, cosine in reference.items() if round(cosine, 9) >= 0.4
    }
    assert expected and actual == pytest.approx(expected, abs=1e-8)


def test_strong_pairs_match_exact_cosines_on_edge_cases(spark, odd_dir):
    rows = read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    assert_strong_pairs(
        variants.approx_item_cosines(spark, odd_dir), exact_cosines(rows, 10)
    )


def test_finds_pairs_shared_only_by_heavy_users(spark):
    rng = random.Random(1)
    rows = [
        (u, rng.randrange(40), rng.choice([1.0, 3.0, 5.0]))
        for u in range(60)
        for _ in range(3)
    ]
    for heavy_user, size in enumerate((10, 20, 40, 50, 50), 100):
        rows += [
            (heavy_user, i, rng.choice([1.0, 2.0, 9.0]))
            for i in rng.sample(range(50), size)
        ]
    actual_df = strong_item_pairs(
        make_df(spark, rows + INVALID_ROWS), 2, 0.4, heavy_above=4
    )
    assert_strong_pairs(actual_df, exact_cosines(rows, 2))


def exact_lookalikes(rows):
    liked = {
        user: items
        for user, items in brute_force.liked_items_by_user(rows).items()
        if len(items) >= 20
    }
    overlaps = [
        (
            a,
            b,
            len(liked[a] & liked[b]),
            len(liked[a] & liked[b]) / len(liked[a] | liked[b]),
        )
        for a, b in combinations(sorted(liked), 2)
    ]
    return {row for row in overlaps if row[3] >= 0.8}


def test_lookalikes_have_exact_scores_and_include_all_identical_item_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    rng, rows = random.Random(1), []
    for cluster in range(12):
        items = rng.sample(range(300), 26)
        for member, num_missing in enumerate(
            [0] * (15 if cluster == 0 else 2) + [1, 3, 5, 7]
        ):
            rows += [
                (cluster * 100 + member, i, 1.0)
                for i in rng.sample(items, 26 - num_missing)
            ]
    rows += rows[::5] + INVALID_ROWS + [(0, 999, 0.0)]
    actual = as_tuples(lookalike_users(make_df(spark, rows), 20, 0.8))
    expected = exact_lookalikes(rows)
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert {row for row in expected if row[3] == 1} <= set(actual) <= expected


def test_lookalikes_match_exact_results_on_shop_dataset(spark, shop_dir):
    rows = read_table_rows(shop_dir, "interactions", "user_id", "item_id", "score")
    assert_same_rows(
        quality.approx_lookalike_users(spark, shop_dir), exact_lookalikes(rows)
    )


def test_low_cardinality_reach_is_exact(spark, odd_dir):
    visits = defaultdict(list)
    for user, item, score, occurred_at, _ in read_table_rows(odd_dir, "interactions"):
        if occurred_at and brute_force.usable([(user, item, score)]):
            visits[item, occurred_at.date().replace(day=1)].append(user)
    expected = []
    for (item, month), users in visits.items():
        cumulative = {
            u for (i, m), ids in visits.items() if i == item and m <= month for u in ids
        }
        expected.append((item, month, len(users), len(set(users)), len(cumulative)))
    assert_same_rows(quality.approx_item_reach(spark, odd_dir), expected)


def test_high_cardinality_sketches_are_accurate_size_bounded_and_ignore_duplicates(
    spark,
):
    log_df = spark.range(120_000).selectExpr(
        "id % 90000 AS user_id",
        "1 AS item_id",
        "0.0 AS score",
        "timestamp_seconds(id div 60000 * 40 * 86400) AS occurred_at",
    )
    sketches_df = build_monthly_sketches(log_df)
    estimates = sorted(as_tuples(estimate_reach(sketches_df).drop("row_count")))
    counts = [count for row in estimates for count in row[2:]]
    assert counts == pytest.approx([60_000, 60_000, 60_000, 90_000], rel=0.04)
    assert sketches_df.filter("length(users) > 70000").isEmpty()
    duplicated_log_sketches_df = build_monthly_sketches(
        log_df.union(log_df).repartition(5)
    )
    assert_same_rows(
        estimate_reach(duplicated_log_sketches_df).drop("row_count"), estimates
    )


def test_quantiles_are_within_rank_error_bounds(spark, odd_dir):
    rows = brute_force.usable(
        read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    )
    measures = {
        "user_positive_rows": Counter(
            user for user, _, score in rows if score > 0
        ).values(),
        "item_rows": Counter(item for _, item, _ in rows).values(),
    }
    quantiles = as_tuples(quality.approx_activity_quantiles(spark, odd_dir))
    assert len(quantiles) == 14
    for measure, per_mille, value in quantiles:
        values = measures[measure]
        rank = per_mille / 1000 * len(values)
        assert value in values
        assert (
            sum(v < value for v in values) - 1
            <= rank
            <= sum(v <= value for v in values) + 1
        )


def test_sampling_keeps_all_items_for_users_below_limit(spark, odd_dir):
    rows = brute_force.usable(
        read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    )
    max_scores = {(user, item): score for user, item, score in sorted(rows)}
    counts = Counter(user for user, _ in max_scores)
    expected = [
        (user, item, score, counts[user]) for (user, item), score in max_scores.items()
    ]
    assert_same_rows(quality.sample_heavy_users(spark, odd_dir), expected)


def test_sampling_is_uniform_independent_and_deterministic(spark):
    rows = [(user, item, float(item)) for user in range(200) for item in range(40)]
    sample = as_tuples(sample_items_per_user(make_df(spark, rows), 10))
    assert Counter(row[0] for row in sample) == dict.fromkeys(range(200), 10)
    assert {row[3] for row in sample} == {40}
    item_counts = Counter(row[1] for row in sample)
    assert all(28 <= item_counts[item] <= 72 for item in range(40))
    assert_same_rows(
        sample_items_per_user(make_df(spark, rows[::-1] + rows[::3]), 10), sample
    )
