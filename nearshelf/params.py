"""Parameters for the item-to-item model."""

from __future__ import annotations

import math
from dataclasses import dataclass
from numbers import Integral, Real

# Parameters that must be positive integers.
COUNTS = (
    "num_recommendations",
    "min_item_rows",
    "min_user_prefs",
    "max_user_prefs",
    "max_neighbours",
    "profile_size",
)


@dataclass(frozen=True)
class ModelParams:
    """Limits and thresholds for model fitting. Invalid values raise ``ValueError`` on construction.

    Attributes:
        num_recommendations: maximum number of recommendations per user.
        boolean_data: score candidates by similarity alone, ignoring the user's own scores.
        min_item_rows: minimum interactions per item, counted across all users and scores.
        min_user_prefs: minimum positive interactions for a user to be included.
        max_user_prefs: maximum positive interactions for a user to be included.
        max_neighbours: maximum number of neighbours per item.
        profile_size: number of top positive interactions per user kept for recommendations.
        min_cosine: minimum cosine similarity between neighbours, before normalization.
    """

    num_recommendations: int = 100
    boolean_data: bool = False
    min_item_rows: int = 1
    min_user_prefs: int = 2
    max_user_prefs: int = 500
    max_neighbours: int = 30
    profile_size: int = 30
    min_cosine: float = 0.4

    def __post_init__(self) -> None:
        for name in COUNTS:
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
                raise ValueError(
                    f"{name} must be a whole number of at least 1, got {value!r}"
                )
        if self.min_user_prefs > self.max_user_prefs:
            raise ValueError(
                f"min_user_prefs ({self.min_user_prefs}) must not exceed "
                f"max_user_prefs ({self.max_user_prefs})"
            )
        if not isinstance(self.boolean_data, bool):
            raise ValueError(
                f"boolean_data must be True or False, got {self.boolean_data!r}"
            )
        if not isinstance(self.min_cosine, Real) or not math.isfinite(self.min_cosine):
            raise ValueError(
                f"min_cosine must be a finite number, got {self.min_cosine!r}"
            )


DEFAULT_PARAMS = ModelParams()
