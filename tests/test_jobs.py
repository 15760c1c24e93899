"""Test that jobs maintaining stored tables are idempotent and recover from failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from nearshelf.jobs.backfill import backfill_months, read_months
from nearshelf.jobs.preferences import PreferenceTable
from nearshelf.jobs.publish import ServedRecommendations
from nearshelf.sources import snapshots
from nearshelf.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.faults import stopping_before_commit
from tests.support.frames import assert_same_rows, get_file_mtimes, make_df
from tests.support.odd_tables import APRIL, START, ONE_MICROSECOND

LISTS_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"
ROWS = [
    (u, i, float(1 + (u * i) % 3))
    for u in range(1, 7)
    for i in range(10, 16)
    if (u + i) % 3
]


def test_change_feed_merge_is_idempotent(spark, tmp_path):
    log = [(1, item, 1.0, APRIL, APRIL) for item in (10, 20, 30)] + [
        (1, 40, 1.0, None, APRIL)
    ]
    valid = [
        (1, 1, 10, "upsert", 2.0, APRIL - ONE_MICROSECOND),
        (2, 1, 20, "upsert", 3.0, APRIL),
        (3, 1, 30, "delete", None, APRIL),
        (4, 1, 40, "upsert", 4.0, START),
        (5, 1, 50, "delete", None, START),
    ]
    invalid = [(6, 1, 10, "DELETE", None, APRIL), (7, 1, 10, "upsert", None, APRIL)]
    feed_df = make_df(
        spark, [(*c, APRIL) for c in valid + invalid], SCHEMAS["preference_changes"]
    )
    table = PreferenceTable(spark, str(tmp_path))
    table.seed(make_df(spark, log, SCHEMAS["interactions"]))
    with stopping_before_commit():
        table.merge(feed_df)
    assert_same_rows(table.read(), [(*row[:3], None) for row in log])
    for _ in range(2):
        table.merge(feed_df)
        assert_same_rows(
            table.read(), [(1, 10, 1.0, None), (1, 20, 3.0, 2), (1, 40, 4.0, 4)]
        )
        assert_same_rows(table.quarantine(), invalid)


def test_publish_is_atomic_and_emits_only_changed_rows(spark, tmp_path):
    old = [
        (1, 1, 10, 3.0),
        (1, 2, 20, 2.0),
        (1, 3, 30, 1.0),
        (2, 1, 10, 1.0),
        (3, 1, 10, 1.0),
    ]
    new = [(1, 1, 10, 3.0000005), (1, 2, 30, 1.0), (1, 3, 40, 0.5), (3, 1, 10, 1.5)]
    serving_table = ServedRecommendations(spark, str(tmp_path))
    serving_table.publish(make_df(spark, old, LISTS_SCHEMA))
    with stopping_before_commit():
        serving_table.publish(make_df(spark, new, LISTS_SCHEMA))
    assert_same_rows(serving_table.read(), old)

    expected_changes = [
        (1, 20, "delete", 2, None, None),
        (1, 30, "update", 3, 2, 1.0),
        (1, 40, "insert", None, 3, 0.5),
        (2, 10, "delete", 1, None, None),
        (3, 10, "update", 1, 1, 1.5),
    ]
    assert_same_rows(
        serving_table.publish(make_df(spark, new, LISTS_SCHEMA)), expected_changes
    )
    assert_same_rows(serving_table.changes(), expected_changes)
    assert_same_rows(serving_table.read(), new, tolerance=1e-6)
    mtimes_before = get_file_mtimes(tmp_path)
    assert serving_table.publish(make_df(spark, new, LISTS_SCHEMA)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_backfill_handles_year_9999_and_beyond(spark, tmp_path):
    years_df = make_df(spark, ROWS).withColumn("year", F.explode(F.lit([9999, 10000])))
    log_df = years_df.withColumn(
        "occurred_at", F.expr("make_timestamp(year, 12, 15, 0, 0, 0)")
    )
    assert backfill_months(log_df, str(tmp_path)) == ["+10000-12-01", "9999-12-01"]
    stored_df = read_months(spark, str(tmp_path)).withColumn(
        "month_start", F.year("month_start")
    )
    neighbours = brute_force.neighbours(ROWS)
    assert_same_rows(
        stored_df, [(year, *row) for year in (9999, 10000) for row in neighbours]
    )


def test_backfill_recomputes_only_incomplete_or_requested_partitions(spark, tmp_path):
    march = date(2026, 3, 1)
    april = date(2026, 4, 1)
    output_dir = str(tmp_path)
    events = [(*row, APRIL - ONE_MICROSECOND) for row in ROWS[:12]] + [
        (*row, APRIL) for row in ROWS[12:]
    ]
    rows = [(*row, APRIL) for row in [*events, (1, 9, 1.0, None)]]
    log_df = make_df(spark, rows, SCHEMAS["interactions"])
    expected_march = [(march, *row) for row in brute_force.neighbours(ROWS[:12])]
    expected_april = [(april, *row) for row in brute_force.neighbours(ROWS[12:])]

    assert backfill_months(log_df, output_dir) == [str(march), str(april)]
    assert backfill_months(log_df, output_dir) == []
    march_mtimes = get_file_mtimes(tmp_path / "month_start=2026-03-01")
    (tmp_path / "month_start=2026-04-01/_SUCCESS").unlink()
    assert_same_rows(read_months(spark, output_dir), expected_march)
    assert backfill_months(log_df, output_dir) == [str(april)]
    assert backfill_months(log_df, output_dir, redo=[april]) == [str(april)]
    assert_same_rows(read_months(spark, output_dir), expected_march + expected_april)
    assert get_file_mtimes(tmp_path / "month_start=2026-03-01") == march_mtimes
