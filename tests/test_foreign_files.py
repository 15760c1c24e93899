"""Test that jobs overwrite their own output but never files they did not create."""

import pytest

from nearshelf.cli import main
from nearshelf.sources.scratch import write_table
from nearshelf.sources.snapshots import SnapshotStore

LINE = "1 10 4.5\n"


def create_foreign_file(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(LINE)
    return path


def test_write_table_does_not_overwrite_foreign_file(spark, tmp_path):
    foreign_file = create_foreign_file(tmp_path / "neighbours")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(foreign_file))
    assert foreign_file.read_text() == LINE


def test_new_version_does_not_overwrite_foreign_directory(spark, tmp_path):
    foreign_file = create_foreign_file(tmp_path / "v1" / "rows" / "kept.txt")
    with pytest.raises(FileExistsError), SnapshotStore(
        spark, str(tmp_path)
    ).new_version() as draft:
        draft.write("rows", spark.range(1))
    assert foreign_file.read_text() == LINE


def test_rerun_overwrites_own_incomplete_output(spark, tmp_path):
    table_dir = tmp_path / "rows"
    write_table(spark.range(3), str(table_dir))
    (table_dir / "_SUCCESS").unlink()
    assert write_table(spark.range(2), f"{table_dir}/").count() == 2
