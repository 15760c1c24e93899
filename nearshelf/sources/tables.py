"""The shop's input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "interactions": (
        "user_id bigint, item_id bigint, score float, occurred_at timestamp, arrived_at timestamp"
    ),
    "interaction_lines": "line_id bigint, file_name string, line string, arrived_at timestamp",
    "preference_changes": (
        "change_id bigint, user_id bigint, item_id bigint, op string, score float, "
        "changed_at timestamp, arrived_at timestamp"
    ),
    "feed_candidates": "user_id bigint, feed string, item_id bigint, weight double",
    "rec_requests": (
        "request_id bigint, user_id bigint, basket array<bigint>, "
        "requested_at timestamp, arrived_at timestamp"
    ),
    "item_catalog": (
        "item_id bigint, title string, category string, tag_list array<string>, "
        "available boolean, listed_at timestamp"
    ),
    "user_accounts": "user_id bigint, market string, erase_requested_at timestamp",
    "model_settings": (
        "setting_id bigint, num_recommendations int, boolean_data boolean, min_item_rows int, "
        "min_user_prefs int, max_user_prefs int, max_neighbours int, profile_size int, "
        "min_cosine double"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and select its declared columns.

    The schema is inferred from the file, so a missing column fails fast instead of reading as null.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        *(column_ddl.split()[0] for column_ddl in SCHEMAS[name].split(", "))
    )
