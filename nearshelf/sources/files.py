"""File utilities for any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """Return whether ``table_dir`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table_dir}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a unique directory under ``parent_dir`` that is deleted on application exit."""
    temp_dir = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def claim_output_folder(spark: SparkSession, output_dir: str) -> None:
    """Write an ownership marker alongside ``output_dir`` so that a rerun may overwrite it.

    Raises ``FileExistsError`` if the directory is non-empty and has no marker: its files were
    not written by this library and could be the job's own input.
    """
    parent_dir, _, name = qualify_path(spark, output_dir).rpartition("/")
    fs, marker_path = _get_fs_and_path(spark, f"{parent_dir}/_claims/{name}")
    if fs.exists(marker_path):
        return
    if list_names(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} holds files that no job of this library wrote"
        )
    fs.createNewFile(marker_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(value, indent=2).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
