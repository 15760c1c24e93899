"""Read and write a corpus's token ids as Simple-8b files, sorted by ascending document id.

A file is a sequence of segments of whole documents, stored as little-endian 64-bit integers:

    magic number, then the length of each of the six sections that follow
    document ids       non-null ids only; documents with a null id come last
    document offsets   each document's start in the segment's token ids, plus the end of the last
    words, escapes, word offsets and escape offsets, as in ``simple8b.EncodedBlocks``

A versioned ``manifest`` table alongside the files lists each one with its ``start`` offset in the
global token stream. The manifest is committed last, and only the files it lists belong to the
corpus, so a rerun takes effect atomically and deletes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearshelf.llm import simple8b
from nearshelf.llm.texts import clean_text_column
from nearshelf.llm.tokens import LibraryEncoder, PerWorkerCache, to_tokens_array
from nearshelf.sources import files
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.snapshots import SnapshotStore

MAGIC = b"SIMPLE8B"

_INTEGER_DTYPE = np.dtype("<i8")
_NUM_SECTIONS = 6


class Segment(NamedTuple):
    """A batch of documents with their concatenated token ids and per-document offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the files, and return their manifest.

    Texts are range-partitioned by id in one shuffle, and each partition is written to one file,
    segment by segment. Every task attempt uses a unique file name, so a lost executor leaves at
    most an orphan file that is not in the manifest. Null texts are treated as empty. Every row is
    written: duplicate ids are ordered by text hash, and null ids sort last.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    encoder = PerWorkerCache(spark, tokenizer_path, LibraryEncoder)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Segment]:
        doc_ids = batch["id"]
        for token_ids, offsets in encoder.get().encode(batch["text"], end_id):
            yield Segment(doc_ids[: len(offsets) - 1], token_ids, offsets)
            doc_ids = doc_ids[len(offsets) - 1 :]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = chain.from_iterable(map(tokenize_batch, batches))
        if first_segment := next(segments, None):
            partition_id = TaskContext.get().partitionId()
            yield _write_file(folder, partition_id, chain([first_segment], segments))

    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "part bigint, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    )
    manifest = materialize_table(sorted_texts.mapInArrow(write_partition, schema))
    # The unpartitioned window is safe here: there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    with SnapshotStore(spark, folder).new_version() as draft:
        return draft.write("manifest", manifest.withColumn("start", start))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``tokens``."""
    folder = files.qualify_path(spark, folder)
    manifest = SnapshotStore(spark, folder).read("manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                for doc_ids, token_ids, offsets in read_segments(source):
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "tokens": to_tokens_array(token_ids, offsets),
                        }
                    )
                    start += len(token_ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the ids that the manifest lists"
                )

    one_file_per_task = manifest.repartitionById(
        max(manifest.count(), 1), F.col("part").cast("int")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    return one_file_per_task.mapInArrow(read_partition, schema)


def write_segment(sink: BinaryIO, segment: Segment) -> None:
    """Append one segment to a file."""
    encoded = simple8b.encode(segment.ids)
    sections = [segment.doc_ids.drop_null().to_numpy(), segment.offsets, *encoded]
    sink.write(MAGIC)
    for array in [np.array([len(section) for section in sections]), *sections]:
        sink.write(array.astype(_INTEGER_DTYPE).tobytes())


def read_segments(source: BinaryIO) -> Iterator[Segment]:
    """Yield a file's segments, decoding one at a time. Does not require Spark."""

    def read_integers(count: int) -> np.ndarray:
        return np.frombuffer(
            source.read(count * _INTEGER_DTYPE.itemsize), _INTEGER_DTYPE, count
        )

    while magic := source.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("This is not a Simple-8b token file")
        doc_ids, offsets, words, *other_sections = map(
            read_integers, read_integers(_NUM_SECTIONS).tolist()
        )
        null_ids = pa.nulls(len(offsets) - 1 - len(doc_ids), pa.int64())
        token_ids = simple8b.decode(
            simple8b.EncodedBlocks(words.astype(np.uint64), *other_sections)
        )
        yield Segment(
            pa.concat_arrays([pa.array(doc_ids), null_ids]), token_ids, offsets
        )


def _write_file(
    folder: str, partition_id: int, segments: Iterable[Segment]
) -> pa.RecordBatch:
    """Write a new file and return its manifest entry."""
    file_name, (fs, path) = (
        f"tokens-{partition_id:06}-{uuid.uuid4().hex}.s8b",
        _resolve_file_system(folder),
    )
    entry = {"part": partition_id, "file": file_name, "n_documents": 0, "n_tokens": 0}
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{file_name}") as sink:
        for segment in segments:
            write_segment(sink, segment)
            entry["n_documents"] += len(segment.doc_ids)
            entry["n_tokens"] += len(segment.ids)
        entry["n_bytes"] = sink.tell()
    return pa.RecordBatch.from_pylist([entry])


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), os.path.normpath(path)
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
