"""The shop's date boundaries and standard parameters, shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.functions.time import utc_midnight
from nearshelf.params import ModelParams
from nearshelf.sources.tables import read_table

FEBRUARY_START = utc_midnight(2026, 2, 1)
MARCH_START = utc_midnight(2026, 3, 1)
APRIL_START = utc_midnight(2026, 4, 1)
LAST_WEEK_START = utc_midnight(2026, 4, 24)
LAST_DAY_START = utc_midnight(2026, 4, 30)
MAY_START = utc_midnight(2026, 5, 1)

# Number of items shown per page.
PAGE_SIZE = 10
SINGLE_PAGE_PARAMS = ModelParams(num_recommendations=PAGE_SIZE)

# Cold-start items below this threshold have too few interactions to be reliable.
ESTABLISHED_ITEM_PARAMS = ModelParams(min_item_rows=5)

# A small model in which every limit takes effect.
COMPACT_MODEL_PARAMS = ModelParams(
    num_recommendations=PAGE_SIZE,
    min_item_rows=5,
    min_user_prefs=3,
    max_user_prefs=200,
    max_neighbours=10,
    profile_size=15,
    min_cosine=0.2,
)


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw interaction log."""
    return read_table(spark, data_dir, "interactions")
