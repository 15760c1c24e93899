"""Streaming jobs keep exactly-once semantics across restarts and micro-batch boundaries."""

from datetime import date, timedelta

import pytest

from nearshelf import fit
from nearshelf.cli import main
from nearshelf.sources import snapshots
from nearshelf.sources.tables import SCHEMAS
from nearshelf.streaming.ingest import PreferenceUpsertStream, TextIngest
from nearshelf.streaming.serving import DailyHitCounter, RequestServingStream
from nearshelf.streaming.trending import TrendingItems
from tests.support.faults import stopping_after_commit, stopping_before_commit
from tests.support.frames import assert_same_rows, make_df
from tests.support.odd_tables import APRIL, START, ONE_MICROSECOND

DAY = timedelta(days=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Stream two batches into a job. The second is interrupted twice and triggers compaction."""
    monkeypatch.setattr(snapshots, "MAX_PARTS", 1)

    def run_job(job, table_name, batch1, batch2):
        input_dir = str(tmp_path / "inbox")
        schema = SCHEMAS[table_name]
        make_df(spark, batch1, schema).write.parquet(input_dir)
        stream = spark.readStream.schema(schema).parquet(input_dir)
        job.start(stream).awaitTermination()
        make_df(spark, batch2, schema).write.mode("append").parquet(input_dir)
        for inject_failure in (stopping_before_commit, stopping_after_commit):
            with inject_failure():
                job.start(stream).awaitTermination()
        job.start(stream).awaitTermination()
        assert job.snapshots.latest() == 2
        return job.read()

    return run_job


@pytest.fixture
def user_lists(spark):
    schema = "user_id bigint, entries array<struct<item_id: bigint, weight: double>>"
    return make_df(spark, [(1, [(30, 3.0), (10, 2.0), (20, -1.0)])], schema)


def with_timestamps(rows):
    return [(*row, APRIL, APRIL) for row in rows]


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, run, folder):
    batch1 = [(1, "a", "1 2 3", APRIL - ONE_MICROSECOND), (2, "a", None, APRIL)]
    batch2 = [(3, "b", "1 2 3", APRIL), (4, "b", "1 2 x", APRIL)]
    job = TextIngest(spark, folder)
    actual = run(job, "interaction_lines", batch1, batch2)
    assert_same_rows(
        actual, [(1, date(2026, 3, 31), 1, 2, 3.0), (3, date(2026, 4, 1), 1, 2, 3.0)]
    )
    assert_same_rows(
        job.quarantine(), [("a", 2, None, "short"), ("b", 4, "1 2 x", "bad_score")]
    )


def test_stale_upsert_does_not_undo_delete(spark, run, folder):
    batch1 = [
        (5, 1, 10, "delete", None, APRIL, APRIL),
        (6, 1, 20, "upsert", 1.0, APRIL, APRIL),
    ]
    batch2 = [
        (7, 1, 10, "upsert", 2.0, START, APRIL),
        (8, 1, 20, "upsert", 3.0, APRIL, APRIL),
        (9, 1, 20, "delete", None, None, APRIL),
        batch1[1],
    ]
    job = PreferenceUpsertStream(spark, folder)
    assert_same_rows(run(job, "preference_changes", batch1, batch2), [(1, 20, 3.0, 8)])
    assert_same_rows(job.table.quarantine().select("change_id"), [(9,)])


def test_future_event_time_does_not_mark_other_rows_late(spark, run, folder):
    future = APRIL + 100 * DAY
    batch1 = [
        (1, 10, 1.0, APRIL, APRIL),
        (1, 20, 1.0, future, APRIL),
        (1, 30, 1.0, START, START),
    ]
    batch2 = [(1, 10, 2.0, APRIL, APRIL + DAY), (2, 10, 1.0, APRIL, APRIL + DAY)]
    batch2 += [
        (3, 10, 1.0, APRIL, APRIL + DAY + ONE_MICROSECOND),
        (4, 10, 1.0, None, APRIL + DAY),
    ]
    expected = [
        ((day - offset * DAY).date(), 1, item, user_count)
        for day, item, user_count in ((START, 30, 1), (APRIL, 10, 2), (future, 20, 1))
        for offset in range(7)
    ]
    assert_same_rows(
        run(TrendingItems(spark, folder), "interactions", batch1, batch2), expected
    )


def test_batch_without_likes_preserves_trending_items(spark, run, folder):
    job = TrendingItems(spark, folder, window_days=1)
    actual = run(
        job,
        "interactions",
        with_timestamps([(1, 10, 1.0)]),
        with_timestamps([(1, 20, 0.0)]),
    )
    assert_same_rows(actual, [(APRIL.date(), 1, 10, 1)])


def test_duplicate_request_is_served_once(spark, run, folder, user_lists):
    batch1 = [(1, 1, None), (2, None, [10])]
    batch2 = [(1, 1, None), (3, 1, [None, 30]), (4, 2, [])]
    job = RequestServingStream(spark, folder, user_lists, count=2)
    assert_same_rows(
        run(job, "rec_requests", with_timestamps(batch1), with_timestamps(batch2)),
        [(1, 1, [30, 10]), (2, None, []), (3, 1, [10, 20]), (4, 2, [])],
    )


def test_deduplicates_requests_within_and_across_consecutive_batches(
    spark, tmp_path, folder, user_lists
):
    input_dir = str(tmp_path / "inbox")
    job = RequestServingStream(spark, folder, user_lists, count=1)
    requests = with_timestamps([(1, 1, [None, 30])] * 40 + [(2, None, None)] * 3)
    make_df(spark, requests, SCHEMAS["rec_requests"]).repartition(4).write.parquet(
        input_dir
    )
    job.watch(input_dir, files_per_batch=2).awaitTermination()
    assert job.snapshots.latest() == 2
    assert_same_rows(job.read(), [(1, 1, [10]), (2, None, [])])


def test_deduplicates_likes_per_day(spark, run, folder, user_lists):
    batch1 = with_timestamps([(1, 10, 1.0), (1, 99, 1.0), (2, 10, 1.0)]) + [
        (1, 20, 1.0, START, APRIL)
    ]
    batch2 = with_timestamps([(1, 10, 5.0)]) + [(2, 10, 1.0, APRIL + DAY, APRIL + DAY)]
    assert_same_rows(
        run(
            DailyHitCounter(spark, folder, user_lists, since=APRIL),
            "interactions",
            batch1,
            batch2,
        ),
        [(date(2026, 4, 1), 3, 2, 1, 0.5), (date(2026, 4, 2), 1, 0, 0, None)],
    )


def test_rejects_out_of_sequence_batch_id(spark, folder):
    with pytest.raises(RuntimeError, match="does not follow"):
        TextIngest(spark, folder).process(make_df(spark, []), batch_id=3)
