"""Select each item's top-k links from a large link table, without a row-level shuffle or sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.functions.numeric import round9_numpy, salt_bucket_id
from nearshelf.operators.parcels import (
    MIN_ENTRIES_PER_TASK,
    PayloadSpec,
    BlocksByPayload,
    shuffle_and_process_in_batches,
    nest_by_key,
)
from nearshelf.operators.weighted_lists import local_top_k_items

# Items are hashed into this many buckets per shuffle partition.
_BUCKETS_PER_PARTITION = 16


def build_top_link_lists(links: DataFrame, count: int) -> DataFrame:
    """Return the packed ``normalized_neighbour_lists`` of ``links``. ``cosine`` must be non-null.

    A map-side top-k runs before the shuffle, so no task has to collect all of a hot item's links.
    """
    keyed_links = links.select("item_id", "similar_item_id", "cosine").toDF(
        "owner", "item_id", "cosine"
    )
    payload_spec = PayloadSpec("links", to_arrow_schema(keyed_links.schema))
    dtypes = dict(keyed_links.dtypes)

    def select_top_k(table: pa.Table) -> pa.Table:
        rounded = round9_numpy(table["cosine"].to_numpy())
        table = table.append_column("score", [rounded]).rename_columns(
            {"owner": "user_id"}
        )
        return local_top_k_items(table, count).rename_columns({"user_id": "owner"})

    def merge_and_normalize(blocks: BlocksByPayload) -> list[pa.RecordBatch]:
        top_k = select_top_k(payload_spec.unpack(blocks))
        top_cosine = top_k["cosine"].to_numpy()[
            np.arange(len(top_k)) + 1 - top_k["rank"].to_numpy()
        ]
        weights = pc.divide(top_k["cosine"], pa.array(top_cosine, mask=top_cosine == 0))
        entries = top_k.select(["owner", "item_id"]).append_column("weight", weights)
        return nest_by_key(entries, "owner", "entries").to_batches(MIN_ENTRIES_PER_TASK)

    n_buckets = _BUCKETS_PER_PARTITION * int(
        keyed_links.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entry_type = f"struct<item_id {dtypes['item_id']}, weight double>"
    map_output = payload_spec.send(
        keyed_links, salt_bucket_id(n_buckets, "owner"), select_top_k
    )
    item_lists = shuffle_and_process_in_batches(
        map_output,
        merge_and_normalize,
        f"owner {dtypes['owner']}, entries array<{entry_type}>",
    )
    return item_lists.withColumnRenamed("owner", "item_id")
