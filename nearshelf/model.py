"""Fit, save and load the model's neighbour lists and recommendations."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.operators.ranking import from_nested
from nearshelf.operators.recommend import (
    candidate_scores,
    recommend,
    recommendation_lists,
)
from nearshelf.operators.similarity import (
    packed_neighbour_lists,
    ratings_and_pairs,
    unpack_neighbours,
)
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.sources.scratch import materialize
from nearshelf.sources.snapshots import SnapshotStore

ENTRY_COLUMNS = ("owner_id", "rank", "item_id", "weight")

# The owner, item and weight columns of the recommendation table.
_RECOMMENDATION_COLUMNS = ("user_id", "item_id", "score")


@dataclass(frozen=True)
class Model:
    """The result of ``fit``. Ratings and item lists are materialized; other tables are lazy.

    Attributes:
        params: the parameters used to fit the model.
        ratings: the active users' ratings, as returned by ``active_ratings``.
        item_lists: the neighbours as one row of sorted ``entries`` per ``item_id``.
    """

    params: ModelParams
    ratings: DataFrame
    item_lists: DataFrame

    @classmethod
    def from_pairs(
        cls, params: ModelParams, ratings: DataFrame, pairs: DataFrame
    ) -> Model:
        """Build a model from ``ratings`` and their precomputed ``similar_pairs``."""
        item_lists = packed_neighbour_lists(ratings, pairs, params.max_neighbours)
        return cls(params, ratings, materialize(item_lists))

    @property
    def neighbours(self) -> DataFrame:
        """Each item's neighbours: ``item_id``, ``rank``, ``similar_item_id``, ``similarity``."""
        return unpack_neighbours(self.item_lists)

    @cached_property
    def candidates(self) -> DataFrame:
        """All candidates before top-k: ``user_id``, ``item_id``, ``source_count``, ``score``."""
        return candidate_scores(self.ratings, self.item_lists, self.params)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Each user's top-k candidates: ``user_id``, ``rank``, ``item_id`` and ``score``."""
        return recommend(self.ratings, self.item_lists, self.params)

    @cached_property
    def user_lists(self) -> DataFrame:
        """The recommendations as one row of sorted ``entries`` per ``user_id``."""
        return recommendation_lists(self.ratings, self.item_lists, self.params)

    def save(self, folder: str) -> int:
        """Save the item lists, user lists and parameters as a new version, and return its number.

        ``load_model`` keeps returning the previous version until the write is complete.
        """
        snapshots = SnapshotStore(self.ratings.sparkSession, folder)
        with snapshots.new_version(params=asdict(self.params)) as draft:
            draft.write("item_lists", self.item_lists)
            draft.write("user_lists", self.user_lists)
        return draft.version


@dataclass(frozen=True)
class SavedModel:
    """A model loaded by ``load_model``, with the same four tables as a ``Model``."""

    params: ModelParams
    item_lists: DataFrame
    user_lists: DataFrame

    @property
    def neighbours(self) -> DataFrame:
        """One row per item and neighbour."""
        return unpack_neighbours(self.item_lists)

    @property
    def recommendations(self) -> DataFrame:
        """One row per user and recommended item."""
        return from_nested(self.user_lists, *_RECOMMENDATION_COLUMNS)

    @property
    def entries(self) -> DataFrame:
        """Union of both tables: ``kind``, ``owner_id``, ``rank``, ``item_id`` and ``weight``."""
        return union_by_kind(self.neighbours, self.recommendations, *ENTRY_COLUMNS)


def union_by_kind(item_df: DataFrame, user_df: DataFrame, *columns: str) -> DataFrame:
    """Union two DataFrames by position, returning ``kind`` ('item' or 'user') and ``columns``."""
    combined_df = item_df.select(F.lit("item"), "*").union(
        user_df.select(F.lit("user"), "*")
    )
    return combined_df.toDF("kind", *columns)


def fit(interactions: DataFrame, params: ModelParams = DEFAULT_PARAMS) -> Model:
    """Fit the item-to-item model on a table of ``user_id``, ``item_id`` and ``score``.

    The schema is validated before any work starts. User profiles are selected before the item
    filter is applied, so rare items can count towards the profile size limit.
    """
    return Model.from_pairs(params, *ratings_and_pairs(interactions, params))


def load_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> SavedModel:
    """Load a version saved by ``Model.save``, defaulting to the latest committed version."""
    snapshots = SnapshotStore(spark, folder)
    version = snapshots.latest() if version is None else version
    return SavedModel(
        ModelParams(**snapshots.notes(version)["params"]),
        snapshots.read("item_lists", version),
        snapshots.read("user_lists", version),
    )
