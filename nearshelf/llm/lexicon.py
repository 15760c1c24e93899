"""Map the words of a corpus to token IDs that every task can compute without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.parcels import rebatch_parts
from nearshelf.llm.texts import split_words, iter_text_chunks, get_utf8_buffers
from nearshelf.sources.scratch import materialize_table

# The end-of-text token, which is also the context of a text's first word.
END_TOKEN_ID = 1
# A word's signature is its 61-bit hash plus this offset, so it exceeds every rank.
MIN_SIGNATURE = 2**61

_CHUNK_BYTES = 2 * 2**20
_COUNT_BATCH_SIZE = 1_000_000


class Lexicon:
    """Assigns token IDs: the frequency rank for common words, the hash signature for the rest.

    Small IDs compress well, and a larger ID indicates a rarer word.
    """

    def __init__(self, ranked_signatures: np.ndarray) -> None:
        self._ranked = ranked_signatures

    def tokens(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Tokenize texts in chunks, yielding (slice, flattened token IDs, token count per text).

        Words are split on ASCII whitespace and ASCII letters are lowercased. Each text ends with
        ``END_TOKEN_ID``.
        """
        rank_index = pd.Index(self._ranked)
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            signatures, codes, offsets = _factorize_words(texts[chunk])
            ranks = rank_index.get_indexer(signatures)
            token_ids = np.where(ranks < 0, signatures, ranks).take(codes)
            yield chunk, np.insert(token_ids, offsets[1:], END_TOKEN_ID), np.diff(
                offsets
            ) + 1

    def signatures(self, token_ids: np.ndarray) -> np.ndarray:
        """Convert token IDs to signatures, which do not depend on which words are ranked."""
        return np.where(
            token_ids < MIN_SIGNATURE,
            self._ranked.take(token_ids, mode="clip"),
            token_ids,
        )


def rank_frequent_words(texts: DataFrame, max_words: int) -> tuple[np.ndarray, int]:
    """Rank up to ``max_words`` words, returning the ``Lexicon`` array and the total token count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, counts in rebatch_parts(
            _count_words(batches), _COUNT_BATCH_SIZE
        ):
            codes, words = pd.factorize(signatures)
            counts = np.bincount(codes, counts).astype(np.int64)
            # Words that occur once in a block are not candidates and only count toward the total.
            is_repeated = counts > 1
            block_counts = np.append(counts[is_repeated], (~is_repeated).sum())
            yield pa.record_batch(
                {"word": np.append(words[is_repeated], END_TOKEN_ID), "n": block_counts}
            )

    partial_counts = texts.mapInArrow(count_partition, "word bigint, n bigint")
    counts = materialize_table(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_tokens = counts.agg(F.sum("n")).first()[0] or 0
    # This filter limits the final sort to at most 100 * ``max_words`` rows.
    candidates = counts.where(
        (F.col("word") != END_TOKEN_ID) & (F.col("n") >= n_tokens / (100 * max_words))
    )
    ranked = (
        candidates.orderBy(F.desc("n"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
    )
    return np.append(np.arange(END_TOKEN_ID + 1), ranked), n_tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            signatures, codes, offsets = _factorize_words(batch["text"][chunk])
            yield np.append(
                [signatures, np.bincount(codes)],
                [[END_TOKEN_ID], [len(offsets) - 1]],
                axis=1,
            )


def _factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode words into (distinct signatures, word codes, per-text word offsets)."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    words, starts = split_words(data, offsets)
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    signatures = (hashes >> 3).astype(np.int64) + MIN_SIGNATURE
    return signatures, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
