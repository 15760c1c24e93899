"""Persisted table of current preferences that supports out-of-order upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.operators.preferences import (
    current_scores,
    is_valid_change,
    interactions_to_upserts,
    winning_changes,
)
from nearshelf.sources.snapshots import SnapshotStore

_CHANGE_COLUMNS = ("change_id", "user_id", "item_id", "op", "score", "changed_at")


class PreferenceTable:
    """Merge-on-read table with one score per (user, item), taken from the latest change.

    Each merge appends its own deduplicated changes, and reads resolve the latest change across
    all merges. Deletes are retained as tombstones so that a late-arriving, older upsert cannot
    restore a deleted pair. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.snapshots = SnapshotStore(spark, base_path)

    def seed(self, interactions: DataFrame) -> None:
        """Upsert each pair's latest interaction; a change with the same timestamp overrides it."""
        self.merge(interactions_to_upserts(interactions), screen=False)

    def merge(self, changes: DataFrame, screen: bool = True) -> None:
        """Merge ``changes`` atomically, quarantining invalid rows if ``screen`` is set."""
        changes = changes.select(*_CHANGE_COLUMNS)
        is_valid = is_valid_change() if screen else F.lit(True)
        with self.snapshots.new_version() as txn:
            txn.append(
                "preferences",
                winning_changes(changes.filter(is_valid)),
                winning_changes,
            )
            txn.append("quarantine", changes.filter(~is_valid))

    def read(self) -> DataFrame:
        """Return the current ``score`` and its ``change_id`` per ``user_id`` and ``item_id``."""
        return current_scores(self.snapshots.read("preferences"))

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid changes quarantined so far."""
        return self.snapshots.read("quarantine").distinct()
