"""Test top-k ranking, normalization, cumulative offsets and the inverted index."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from nearshelf.functions.numeric import round9
from nearshelf.operators.feeds import merge_top_lists
from nearshelf.operators.filters import active_ratings
from nearshelf.operators.index import item_user_lists
from nearshelf.operators.ranking import normalize_by_max, top_k_per_key, with_offsets
from tests.support.frames import as_tuples, assert_same_rows, make_df

FEEDS_SCHEMA = "user_id bigint, feed string, item_id bigint, weight double"
TWO_FEEDS = [(1, "a", 1, float(w)) for w in (0, 3, 2, 1, 10, 18, 7, 11, 6)] + [
    (1, "b", 1, float(w)) for w in (0, 30, 28, 1, 10, 18)
]


@pytest.mark.parametrize("partial_limit", [1000, 2])
def test_top_k_keeps_highest_ranked_rows_per_key(spark, set_conf, partial_limit):
    set_conf({"spark.sql.optimizer.windowGroupLimitThreshold": partial_limit})
    top_df = top_k_per_key(
        make_df(spark, TWO_FEEDS, FEEDS_SCHEMA), ["feed"], [F.desc("weight")], 5
    )
    expected = {"a": (18, 11, 10, 7, 6), "b": (30, 28, 18, 10, 1)}
    assert_same_rows(
        top_df,
        [
            (1, f, 1, float(w), rank)
            for f in expected
            for rank, w in enumerate(expected[f], 1)
        ],
    )


def test_top_k_requires_positive_k(spark):
    with pytest.raises(ValueError):
        top_k_per_key(make_df(spark, TWO_FEEDS, FEEDS_SCHEMA), ["feed"], ["weight"], 0)


def test_merge_top_lists_preserves_duplicates(spark):
    merged_df = merge_top_lists(make_df(spark, TWO_FEEDS, FEEDS_SCHEMA), 5)
    assert_same_rows(merged_df, [(1, [(1, w) for w in (30.0, 28.0, 18.0, 18.0, 11.0)])])


def test_normalize_by_max_handles_zero_and_negative_maximum(spark):
    expected = [
        *[("plain", 4.0, 1.0), ("plain", -1.0, -0.25)],
        *[("zero", 0.0, None), ("zero", -3.0, None)],
        *[("negative", -2.0, 1.0), ("negative", -6.0, 3.0)],
    ]
    df = make_df(spark, [row[:2] for row in expected], "feed string, weight double")
    assert_same_rows(normalize_by_max(df, ["feed"]), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_offsets_accumulate_across_range_partitions(spark, set_conf, keys):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, n, 1 + n % 3)
        for key, count in ((1, 3), (2, 200), (3, 40))
        for n in range(count)
    ]
    groups = (
        [[row for row in rows if row[0] == key] for key in (1, 2, 3)]
        if keys
        else [rows]
    )
    expected = [
        (*row, offset)
        for group in groups
        for row, offset in zip(group, accumulate((row[2] for row in group), initial=0))
    ]
    df = make_df(spark, rows[::-1], "key int, n int, size int")
    assert_same_rows(with_offsets(df, keys, ["key", "n"], F.col("size")), expected)


def test_duplicate_rows_span_index_blocks(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    entries = [(user, score) for user in range(20) for score in (1.0, 2.0)] + [
        (7, 0.0)
    ] * 25
    ratings_df = active_ratings(
        make_df(spark, [(user, 5, score) for user, score in entries])
    )
    expected = [(5, n + 1, sorted(entries)[n * 10 : n * 10 + 10]) for n in range(7)]
    assert_same_rows(item_user_lists(ratings_df, block_size=10), expected)


def test_round9_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = {
        1 / 1024: 0.000976563,
        -1 / 1024: -0.000976563,
        -1e-12: 0.0,
        0.1 + 0.2: 0.3,
        1e300: 1e300,
    }
    rounded_df = make_df(spark, [(x,) for x in cases], "x double").select(
        "x", round9("x")
    )
    assert repr(dict(as_tuples(rounded_df))) == repr(cases)
