"""Tokenize whole documents using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from nearshelf.llm.pretokens import BYTE_TO_CHAR, SegmentEncoder, get_split_pattern
from nearshelf.llm.texts import (
    annotate,
    to_binary_array,
    clean_text_column,
    iter_text_chunks,
    get_utf8_buffers,
)

# A ``tokens`` column is binary and holds one little-endian unsigned 32-bit integer per token id.
TOKEN_TYPE = np.dtype("<u4")

Tool = TypeVar("Tool")

_CHUNK_BYTES = 2**18


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PerWorkerCache(Generic[Tool]):
    """Broadcasts a tokenizer file and builds an object from its contents once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[str], Tool]
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"text": Path(path).read_text("utf-8")}
        )
        self._build = factory

    def get(self) -> Tool:
        """Return the object, caching it in the broadcast value that workers reuse across tasks."""
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["text"])
        return cache["tool"]


class LibraryEncoder:
    """Encodes texts like ``Tokenizer.encode``, without added special tokens, truncation or padding.

    Byte-level BPE models are called once per distinct pre-token, which is many times faster. All
    other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        use_segments = get_split_pattern(spec) is not None
        self._encode = (
            SegmentEncoder(spec, self._merge).encode if use_segments else self._whole
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each chunk of texts."""
        for id_lists in self._encode(texts):
            ids = id_lists.values.to_numpy().astype(TOKEN_TYPE)
            offsets = id_lists.offsets.to_numpy()
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield ids, offsets

    def _whole(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            encode = self._tokenizer.encode
            ids = [
                encode(text, add_special_tokens=False).ids
                for text in texts[chunk].to_pylist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = get_utf8_buffers(pretokens)
        byte_level_text, _ = codecs.charmap_decode(
            data.tobytes(), "strict", BYTE_TO_CHAR
        )
        tokenize = self._tokenizer.model.tokenize
        bounds = offsets.tolist()
        ids, id_offsets = [], [0]
        for start, end in zip(bounds, bounds[1:]):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), pa.array(ids, pa.int32())
        )


def to_tokens_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert concatenated token ids and their offsets to the values of a ``tokens`` column."""
    data = ids.astype(TOKEN_TYPE, copy=False).view(np.uint8)
    return to_binary_array(data, offsets * TOKEN_TYPE.itemsize)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    end_id: int | None = None,
) -> DataFrame:
    """Add ``tokens``: each text's token ids as 32-bit integers, followed by ``end_id`` if given.

    Null texts are treated as empty. Rows are encoded independently, without a shuffle.
    """
    encoder = PerWorkerCache(docs.sparkSession, tokenizer_path, LibraryEncoder)

    def tokenize_batch(texts: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for ids, offsets in encoder.get().encode(texts, end_id):
            yield {"tokens": to_tokens_array(ids, offsets)}

    return annotate(docs, clean_text_column(text_col), "tokens binary", tokenize_batch)
