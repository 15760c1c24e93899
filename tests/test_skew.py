"""Hot users, hot items and duplicate rows are split across tasks without changing results."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from nearshelf import ModelParams, fit
from nearshelf.operators import (
    cooccurrence,
    filters,
    joins,
    pairs,
    profiles,
    recommend,
    stripes,
    variants,
)
from nearshelf.operators.filters import active_ratings
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ranking import top_k_per_key
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import as_tuples, assert_same_rows, make_df, read_table_rows


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "params",
    [
        ModelParams(min_cosine=0.1, profile_size=5),
        ModelParams(
            min_cosine=0.2, boolean_data=True, min_item_rows=15, max_neighbours=3
        ),
    ],
)
def test_fit_is_unchanged_with_low_skew_thresholds(spark, odd_dir, monkeypatch, params):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 6)
    monkeypatch.setattr(stripes, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(profiles, "ROWS_PER_LANE", 7)
    monkeypatch.setattr(recommend, "MAX_ROWS_SCORED_TOGETHER", 10)
    rows = read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    model = fit(make_df(spark, rows), params)
    assert_same_rows(model.neighbours, brute_force.neighbours(rows, params))
    assert_same_rows(model.recommendations, brute_force.recommendations(rows, params))


def test_fit_is_unchanged_without_broadcasts(spark, odd_dir, set_conf, capsys):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    recommendations = fit(make_df(spark, rows)).recommendations
    assert "Broadcast" not in final_plan(recommendations, capsys)
    assert_same_rows(recommendations, brute_force.recommendations(rows))


def test_active_ratings_scans_interactions_once(spark, odd_dir, capsys):
    plan = final_plan(
        active_ratings(read_table(spark, odd_dir, "interactions")), capsys
    )
    assert plan.count("FileScan") == 1


def test_scoring_with_small_lists_shuffles_once(spark, odd_dir, capsys):
    rows = read_table_rows(odd_dir, "interactions", "user_id", "item_id", "score")
    plan = final_plan(fit(make_df(spark, rows)).recommendations, capsys)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(("limit", "marked"), [(100_000, True), (1_000, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, set_conf, monkeypatch, capsys, limit, marked
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined = lookup_join(
        spark.range(500), joins.broadcast_if_small(spark.range(100)), ["id"]
    )
    assert ("Broadcast" in final_plan(joined, capsys)) == marked


@pytest.mark.parametrize(("grows_to", "tasks"), [(0, 8), (10**7, 32), (10**13, 2_000)])
def test_partition_count_scales_with_expanded_size(spark, grows_to, tasks):
    assert (
        joins.spread(spark.range(9), "id", grows_to=grows_to).rdd.getNumPartitions()
        == tasks
    )


def test_large_group_pairs_are_generated_once_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 10)
    df = make_df(
        spark, [(1, n, 120) for n in range(120)], "owner int, member int, size int"
    )
    tiles = pairs.pack_tiles(df, ["owner"], ["member"], "size")
    actual = pairs.explode_pairs(pairs.build_partner_lists(tiles))
    actual = as_tuples(
        actual.select(F.array("a.member", "b.member"), F.spark_partition_id())
    )
    assert sorted(pair for pair, _ in actual) == list(combinations(range(120), 2))
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < len(actual) / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_between_aggregations_on_join_key_uses_skew_join(
    spark, set_conf, capsys, how
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    numbers = spark.range(0, 100_000, 1, 16)
    skewed_df = numbers.selectExpr("if(id % 7 < 5, 0, id) AS key", "hash(id) AS x")
    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    result = joined.groupBy("key").sum("x") if how != "anti" else joined
    assert "skew=true" in final_plan(result, capsys)


def rows_per_task(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_many_distinct_dislikes_of_two_items_are_split_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 50)
    rows = [(1, item, -float(n)) for item in (10, 20) for n in range(1, 401)]
    rows += [(1, 30, 1.0), (1, 30, 2.0), (2, 10, 1.0), (2, 20, 2.0), (2, 20, 1.0)]
    ratings = materialize_table(active_ratings(make_df(spark, rows)))
    row_counts = rows_per_task(cooccurrence.compute_rating_products(ratings))
    assert max(row_counts) < sum(row_counts) / 4
    assert_same_rows(fit(make_df(spark, rows)).neighbours, brute_force.neighbours(rows))
    products = {a * b for a in range(1, 401) for b in range(1, 401)}
    actual = cooccurrence.compute_item_dot_products(
        cooccurrence.build_cooccurrence_pairs(ratings)
    )
    expected = (10, 20, 2, len(products) + 2, sum(products) + 3.0)
    assert_same_rows(actual.filter("item_b = 20"), [expected])


def test_duplicates_are_joined_once_and_expanded_evenly(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(filters, "COPIES_PER_RUN", 50)
    eligible = [(1, 10, 0.0)] * 6_001 + [(1, 20, 1.0)] * 2
    interactions = make_df(spark, [*eligible, (1, 30, 1.0), (2, 10, 1.0)])
    actual = filters.eligible_interactions(interactions, ModelParams(min_item_rows=2))
    assert_same_rows(actual, eligible)
    assert max(rows_per_task(actual)) < len(eligible) / 4


def test_active_ratings_accepts_merged_duplicates_and_ignores_unrelated_copies_column(
    spark,
):
    rows = [(1, 10, 1.0), (1, 10, 1.0), (1, 20, -1.0), (2, 10, 1.0)]
    df = make_df(spark, rows).withColumn("copies", F.lit(7))
    expected = [(1, 10, 1.0, 2, 2), (1, 20, -1.0, 1, 2)]
    assert_same_rows(active_ratings(df), expected)
    assert_same_rows(
        active_ratings(materialize_table(filters.merge_duplicate_ratings(df))), expected
    )


def test_chunking_hot_neighbour_likes_preserves_recommendations(spark, monkeypatch):
    monkeypatch.setattr(variants, "LIKES_PER_CHUNK", 20)
    rows = [(9, item, 1.0 + item) for item in range(600)]
    rows += [(1, 599, 1.0), (2, 5, 1.0), (2, 700, 1.0)]
    edges = [(1, 9, 1.0), (1, 2, 0.5), (2, 1, 1.0), (9, 2, 1.0)]
    neighbours = make_df(
        spark, edges, "user_id bigint, similar_user_id bigint, similarity double"
    )
    actual = variants.user_based_recommendations(make_df(spark, rows), neighbours, 2)
    expected_user_1 = [(1, 1, 598, 599.0), (1, 2, 597, 598.0)]
    assert_same_rows(actual, [*expected_user_1, (2, 1, 599, 1.0), (9, 1, 700, 1.0)])


def test_hot_neighbour_likes_are_exploded_evenly_across_partitions(spark, monkeypatch):
    repartitioned_dfs = []

    def spy_spread(*args):
        repartitioned_dfs.append(joins.spread(*args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(variants, "LIKES_PER_CHUNK", 20)
    monkeypatch.setattr(variants, "spread", spy_spread)
    df = make_df(spark, [(9, item, 1.0 + item) for item in range(4_000)])
    edges = make_df(
        spark,
        [(1, 9, 1.0)],
        "user_id bigint, similar_user_id bigint, similarity double",
    )
    assert_same_rows(
        variants.user_based_recommendations(df, edges, 1), [(1, 1, 3_999, 4_000.0)]
    )
    row_counts = rows_per_task(repartitioned_dfs[-1].select(F.inline("likes")))
    assert sum(row_counts) == 4_000 and max(row_counts) < sum(row_counts) / 4


@pytest.mark.parametrize(("most", "shuffled"), [(100, False), (10, True)])
def test_prefilter_keeps_matches_and_few_false_positives(
    spark, monkeypatch, capsys, most, shuffled
):
    monkeypatch.setattr(joins, "MAX_MAPPED_KEYS", most)
    df = spark.range(6_000).selectExpr("int(id div 3 - 1000) AS key")
    actual = joins.prefilter_by_keys(df, spark.range(-20, 20).toDF("key"))
    counts = Counter(key for (key,) in actual.collect())
    assert set(range(-20, 20)) <= counts.keys() and len(counts) < 120
    assert set(counts.values()) == {3}
    assert ("Exchange" in final_plan(actual, capsys)) == shuffled


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, [(None,), (0,)], "key int")
    lookup_df = make_df(spark, [(None, "null"), (0, "zero")], "key int, name string")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"), [(None, None), (0, "zero")]
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 3 AS key", "id")
    assert "5, Partial" in final_plan(top_k_per_key(df, ["key"], ["id"], 5), capsys)
