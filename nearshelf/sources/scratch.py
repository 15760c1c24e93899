"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearshelf.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one,
    since its executors do not share a local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if shared_dir and not (current_dir or "").startswith(
            files.qualify_path(spark, shared_dir)
        ):
            sc.setCheckpointDir(shared_dir)
        elif not shared_dir and current_dir is None:
            sc.setCheckpointDir(_local_folder(sc.master))
        return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="nearshelf-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return files.make_temporary_folder(spark, checkpoint_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that repeated reads do not recompute it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` as a Parquet table and read it back.

    Only overwrites tables written this way. A directory containing other files is rejected.
    """
    files.claim_output_folder(df.sparkSession, path)
    return _store(df, path, partition_by)


def _store(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that Spark has accurate size statistics.

    Use this for large results, which benefit from compression and column pruning. It also suits
    iterative self-joins: a checkpoint inherits the size estimate of its plan, which would be
    squared on every iteration.
    """
    return _store(df, scratch_folder(df.sparkSession, "table"), partition_by)
