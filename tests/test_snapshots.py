"""Tests for appends, upserts, compaction and time travel on versioned tables."""

import pytest

from nearshelf.sources import snapshots
from nearshelf.sources.snapshots import SnapshotStore
from tests.support.faults import stopping_before_commit
from tests.support.frames import assert_same_rows, make_df


def test_latest_returns_last_committed_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for version in range(18):
        assert store.latest() == version
        with store.new_version(follows=version):
            assert store.latest() == version
    assert store.notes() == {"follows": 17}


def test_compaction_preserves_every_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 2)
    store = SnapshotStore(spark, str(tmp_path))

    def sum_numbers(df):
        return df.selectExpr("sum(n) AS n")

    for n in range(1, 7):
        with store.new_version() as draft:
            draft.append(
                "numbers", make_df(spark, [(n,)], "n bigint"), compact=sum_numbers
            )
    for version in range(1, 7):
        assert_same_rows(
            sum_numbers(store.read("numbers", version)), [(sum(range(version + 1)),)]
        )
    assert store.read("numbers").count() == 3


def test_appends_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
    store = SnapshotStore(spark, str(tmp_path))

    def append(n):
        with store.new_version() as draft:
            draft.append("numbers", spark.range(n, n + 1, 1, 1))

    for n in range(29):
        if n % 9 == 0:
            with stopping_before_commit():
                append(n)
        append(n)
        assert len(store.marker()["tables"]["numbers"]["parts"]) <= 7
    assert (
        len({path.rpartition("/")[0] for path in store.read("numbers").inputFiles()})
        == 3
    )
    assert_same_rows(store.read("numbers"), spark.range(29))


def test_upserts_update_and_delete_rows_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 2)
    store = SnapshotStore(spark, str(tmp_path))
    expected = {}
    for key, value in [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (2, "d"),
        (1, None),
        (3, None),
        (3, "e"),
    ]:
        with store.new_version() as draft:
            draft.upsert(
                "names", make_df(spark, [(key, value)], "key int, name string"), ["key"]
            )
        expected[key] = value
        assert_same_rows(
            store.read("names"), [row for row in expected.items() if row[1]]
        )


def test_rejects_concurrent_write_of_same_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.new_version(), store.new_version():
        pass
    assert store.latest() == 1
