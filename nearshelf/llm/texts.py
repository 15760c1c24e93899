"""Helpers for passing whole texts to vectorised code in batches of bounded byte size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearshelf.llm.arrays import chunk_by_size, lengths_to_offsets

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 10 * 2**20

# Per-row overhead added to each text's size, which also bounds the number of rows per chunk.
_ROW_BYTES = 64


def clean_text_column(name: str) -> Column:
    """Return the text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Batches of whole texts reach Spark's 64 MB default, and every task holds several off-heap
    copies of a batch: in a buffer that grows by doubling, and in its Python worker.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def annotate(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    process_batch: Callable[[pa.Array], Iterable[Mapping[str, Any]]],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``df`` using an Arrow UDF.

    Only ``input_col`` is sent to Python, in bounded batches. ``process_batch`` takes a batch of
    values and yields a mapping of column names to arrays for each consecutive chunk of it.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in process_batch(batch):
                arrays = [
                    pa.array(chunk[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a downstream filter.
    result = annotate_udf.asNondeterministic()(input_col)
    temp_col = f"_{uuid.uuid4().hex}"
    output_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's offset into it."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``; a longer text gets its own."""
    return chunk_by_size(np.diff(get_utf8_buffers(texts)[1]) + _ROW_BYTES, max_bytes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the words and their start offsets."""
    is_word_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return (
        to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts)),
        starts,
    )
