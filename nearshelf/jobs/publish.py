"""Publish recommendations to the serving table as incremental change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators.serving import apply_list_changes, list_changes
from nearshelf.sources.scratch import materialize
from nearshelf.sources.snapshots import SnapshotStore


class ServedRecommendations:
    """Versioned recommendation table that stores each snapshot with its change set.

    Both are committed atomically, so readers never see a partial update, and a downstream
    store can stay in sync by replaying the change sets.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.snapshots = SnapshotStore(spark, base_path)

    def publish(self, recommendations: DataFrame) -> DataFrame:
        """Update the table to match ``recommendations`` and return the change set.

        After the initial load, no version is written if the change set is empty.
        """
        is_initial_load = self.snapshots.latest() == 0
        current = recommendations.limit(0) if is_initial_load else self.read()
        changes = materialize(list_changes(current, recommendations))
        if is_initial_load or not changes.isEmpty():
            with self.snapshots.new_version() as txn:
                changes = txn.write("changes", changes)
                txn.write("lists", apply_list_changes(current, changes))
        return changes

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``user_id``, ``rank``, ``item_id`` and ``score`` at a version (default: latest)."""
        return self.snapshots.read("lists", version)

    def changes(self, version: int | None = None) -> DataFrame:
        """Read the change set that produced a version (default: latest)."""
        return self.snapshots.read("changes", version)
