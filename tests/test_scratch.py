"""Test that intermediate results are written to the shared checkpoint directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from nearshelf.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_folder,
    materialize,
    scratch_folder,
)
from tests.support.frames import get_file_mtimes


def session_without_setting(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert materialized_df.count() == 3
    assert Path(urlparse(scratch_folder(spark, "test")).path).is_relative_to(
        checkpoint_dir
    )


def test_cluster_session_requires_checkpoint_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_folder(session_without_setting("yarn"))


def test_local_session_creates_default_checkpoint_directory():
    session = session_without_setting("local[2]")
    checkpoint_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
