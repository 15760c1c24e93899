"""Versioned snapshots of Parquet tables with atomic commits."""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearshelf.sources import files

logger = logging.getLogger(__name__)

# Tiered compaction threshold: this many parts at one level merge into one part at the next.
MAX_PARTS = 20

_VERSION = "_version"


def resolve_current_rows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from an upserted table's parts, dropping tombstones."""
    value_cols = [name for name in parts.columns if name not in (*keys, _VERSION)]
    return _get_latest_rows(parts, keys).dropna("all", subset=value_cols).drop(_VERSION)


def _get_latest_rows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(_VERSION))
    )
    return parts.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")


@dataclass(frozen=True)
class SnapshotStore:
    """Tables in ``<root>/v<n>/<name>``, committed by writing the marker ``<root>/_versions/<n>``.

    Versions are numbered consecutively from 1. The commit marker is written last, so an
    interrupted write leaves earlier versions intact and the retry reuses the version number.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Uses binary search, since a stream creates too many versions to list in every batch.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, f"{self.root}/_versions/{version}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the custom metadata saved with ``version`` (default: latest)."""
        return self.marker(version)["notes"]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read table ``name`` as of ``version`` (default: latest)."""
        table_meta = self.marker(version)["tables"][name]
        parts = self.load(table_meta)
        return (
            resolve_current_rows(parts, table_meta["keys"])
            if "keys" in table_meta
            else parts
        )

    def parts(self, name: str) -> DataFrame:
        """Read the latest version of table ``name``, including superseded and deleted rows."""
        return self.load(self.marker()["tables"][name])

    def load(self, table_meta: dict[str, Any]) -> DataFrame:
        """Read the parts listed in a table's commit marker entry."""
        paths = (
            self.folder(part["version"], part["name"]) for part in table_meta["parts"]
        )
        return self.spark.read.schema(
            StructType.fromJson(table_meta["schema"])
        ).parquet(*paths)

    @contextmanager
    def new_version(self, **notes: Any) -> Iterator[PendingSnapshot]:
        """Stage the next version and commit it if the ``with`` block exits without an error."""
        pending = PendingSnapshot(self, self.latest() + 1)
        files.claim_output_folder(self.spark, f"{self.root}/v{pending.version}")
        yield pending
        marker = {"version": pending.version, "notes": notes, "tables": pending.tables}
        files.create_json(
            self.spark, f"{self.root}/_versions/{pending.version}", marker
        )
        logger.info("Finished version %d in %s", pending.version, self.root)

    def marker(self, version: int | None = None) -> dict[str, Any]:
        """Read the commit marker for ``version`` (default: latest)."""
        path = f"{self.root}/_versions/{self.latest() if version is None else version}"
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"No finished version at {path}")
        return files.read_json(self.spark, path)

    def folder(self, version: int, name: str) -> str:
        """Return the path of the data that ``version`` wrote to table ``name``."""
        return f"{self.root}/v{version}/{name}"


@dataclass(frozen=True)
class PendingSnapshot:
    """An uncommitted version that is not yet visible to readers."""

    snapshots: SnapshotStore
    version: int
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def previous(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table's previous version; for version 1, return an empty copy of ``like``."""
        return (
            self.snapshots.read(name, self.version - 1)
            if self.version > 1
            else like.limit(0)
        )

    def parts(self, name: str) -> DataFrame:
        """Like ``SnapshotStore.parts``, but include this version's uncommitted writes."""
        return self.snapshots.load(self.tables[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and read back the written rows."""
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": [self._part(name, 0)],
        }
        return self._store(name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``df`` to table ``name`` as a new part and read back the appended rows.

        Earlier parts are compacted periodically, keeping both part count and write amplification
        low. During compaction, ``compact`` reduces their rows to an equivalent smaller set.
        """
        stored_df = self.write(name, df)
        if self.version > 1:
            prev_meta = self.snapshots.marker(self.version - 1)["tables"].get(name)
            self.tables[name]["parts"][:0] = (
                self._merged(name, prev_meta, compact) if prev_meta else []
            )
        return stored_df

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` by ``keys`` via ``append``; a row with all-null values deletes its key."""
        versioned_df = df.withColumn(_VERSION, F.lit(self.version))
        stored_df = self.append(
            name, versioned_df, partial(_get_latest_rows, keys=keys)
        )
        self.tables[name]["keys"] = list(keys)
        return stored_df.drop(_VERSION)

    def _merged(
        self,
        name: str,
        table_meta: dict[str, Any],
        compact: Callable[[DataFrame], DataFrame] | None,
    ) -> list[dict[str, Any]]:
        """Compact full levels, cascading up from level 0, and return the resulting part list."""
        parts, level, num_to_merge = table_meta["parts"], 0, 0
        while (level_size := sum(part["level"] == level for part in parts)) + bool(
            level
        ) >= MAX_PARTS:
            if not level_size:
                break
            level, num_to_merge = level + 1, num_to_merge + level_size
        if not num_to_merge:
            return parts
        df = self.snapshots.load({**table_meta, "parts": parts[-num_to_merge:]})
        self._store(f"{name}_compacted", compact(df) if compact else df)
        return [*parts[:-num_to_merge], self._part(f"{name}_compacted", level)]

    def _part(self, name: str, level: int) -> dict[str, Any]:
        return {"version": self.version, "name": name, "level": level}

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = self.snapshots.folder(self.version, name)
        df.write.mode("overwrite").parquet(path)
        return self.snapshots.spark.read.schema(df.schema).parquet(path)
