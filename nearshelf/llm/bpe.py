"""Byte-pair encoding through an index of pair occurrences, and its inverse."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    group_indices_by_key,
    find_run_starts,
)
from nearshelf.llm.pretokens import (
    BYTE_TO_CHAR,
    SegmentEncoder,
    get_split_pattern,
    token_to_bytes,
)
from nearshelf.llm.texts import (
    annotate,
    to_binary_array,
    clean_text_column,
    get_utf8_buffers,
)
from nearshelf.llm.tokens import PerWorkerCache

# The symbol of a place between two pieces, and of one that was merged into its left neighbour.
_GAP_ID = -1

_MAX_INDEXED_BYTES = 2 * 2**20
_DECODE_BATCH_IDS = 2**20


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids``: each whole text's ids under a byte-level BPE tokenizer file.

    They equal those of the ``tokenizers`` library without added special tokens, truncation or
    padding; a special token spelled out in a text gets its own id. A null or empty text has no
    ids. ``with_decoded`` also adds ``decoded``, the text that the ids give back, in the same pass.
    Every row is encoded on its own, without a shuffle.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def describe(texts: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for ids in codec.get().encode(texts):
            yield {
                "token_ids": ids,
                "decoded": codec.get().decode(ids) if with_decoded else None,
            }

    fields = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return annotate(docs, clean_text_column(text_col), fields, describe)


def decode(
    rows: DataFrame, tokenizer_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the text of each list of ids, special tokens included.

    A null list gives the empty text. Null and unknown ids are skipped, and bytes that are not
    UTF-8 become U+FFFD. If the vocabulary marks the ends of words, each mark becomes a space.
    """
    codec = _broadcast_codec(rows, tokenizer_path)

    def describe(lists: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for run in chunk_by_size(np.diff(lists.offsets.to_numpy()), _DECODE_BATCH_IDS):
            yield {"decoded": codec.get().decode(lists[run])}

    ids = F.coalesce(F.col(ids_col).cast("array<bigint>"), F.array())
    return annotate(rows, ids, "decoded string", describe)


def _broadcast_codec(rows: DataFrame, path: str) -> PerWorkerCache[Codec]:
    spec = json.loads(Path(path).read_text("utf-8"))
    options = ("continuing_subword_prefix", "ignore_merges")
    if get_split_pattern(spec) is None or any(
        spec["model"].get(option) for option in options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return PerWorkerCache(rows.sparkSession, path, Codec)


class Codec:
    """Encodes and decodes batches inside a task."""

    def __init__(self, file_text: str) -> None:
        spec = json.loads(file_text)
        self.encode = SegmentEncoder(spec, MergeRules(spec["model"]).apply).encode
        ids = spec["model"]["vocab"] | {
            t["content"]: t["id"] for t in spec["added_tokens"]
        }
        word_end = spec["model"].get("end_of_word_suffix")
        # The last entry stands for every id that the vocabulary lacks.
        spellings = [b""] * (max(ids.values()) + 2)
        for token, token_id in ids.items():
            if word_end and token.endswith(word_end):
                token = token.removesuffix(word_end) + BYTE_TO_CHAR[ord(" ")]
            spellings[token_id] = token_to_bytes(token)
        self._spellings = pa.array(spellings, pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        unknown = len(self._spellings) - 1
        ids = lists.flatten().fill_null(unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown), ids, unknown)
        data, offsets = get_utf8_buffers(self._spellings.take(ids))
        firsts = lists.offsets.to_numpy()
        texts = to_binary_array(data, offsets[firsts - firsts[0]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


class MergeRules:
    """The ranked merges of a vocabulary, applied to many pieces at once."""

    def __init__(self, model: dict[str, Any]) -> None:
        vocab = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = np.array(rules, np.int64).reshape(-1, 3)
        keys = self._rules[:, 0] << 32 | self._rules[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._inner = np.array([vocab[letter] for letter in BYTE_TO_CHAR], np.int32)
        self._final = np.array(
            [vocab[letter + word_end] for letter in BYTE_TO_CHAR], np.int32
        )

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece of bytes."""
        runs = chunk_by_size(np.diff(get_utf8_buffers(pieces)[1]), _MAX_INDEXED_BYTES)
        merged = [self._merge(*get_utf8_buffers(pieces[run])) for run in runs]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *merged])

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge all pieces in one doubly linked list of symbols, rank by rank.

        The index maps the rank of each pair that occurs to the places of its left symbol. The
        lowest rank is applied at all its places at once, and the pairs that this forms are added.
        Places whose pair has since been broken up are weeded out when their rank comes.
        """
        symbols, last_bytes = self._inner[data], offsets[offsets > 0] - 1
        symbols[last_bytes] = self._final[data[last_bytes]]
        symbols = np.insert(symbols, offsets, _GAP_ID)
        places = np.arange(len(symbols), dtype=np.int32)
        before, after = places - 1, places + 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add_pairs(at: np.ndarray) -> None:
            keys = symbols[at].astype(np.int64) << 32 | symbols[after[at]]
            slots = np.searchsorted(self._keys, keys, "right") - 1
            found = self._keys[slots] == keys
            at = at[found]
            for rank, rows in group_indices_by_key(self._ranks[slots[found]]):
                if rank not in index:
                    heapq.heappush(active, rank)
                index.setdefault(rank, []).append(at[rows])

        for part in np.array_split(places[:-1], 8):
            add_pairs(part)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self._rules[rank].tolist()
            at = np.concatenate(index.pop(rank))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if not len(at):
                continue
            if left == right:
                at = _drop_overlapping_matches(np.sort(at), after)
            symbols[at], symbols[after[at]] = merged, _GAP_ID
            after[at] = after[after[at]]
            before[after[at]] = at
            add_pairs(np.concatenate([before[at], at]))

        alive = symbols != _GAP_ID
        firsts = lengths_to_offsets(alive)[offsets + np.arange(len(offsets))]
        return pa.ListArray.from_arrays(firsts.astype(np.int32), symbols[alive])


def _drop_overlapping_matches(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the sorted places of a doubled symbol, every second one in each unbroken chain."""
    at = at[find_run_starts(at)]
    numbers = np.arange(len(at))
    starts_chain = np.append(True, after[at[:-1]] != at[1:])
    return at[(numbers - np.maximum.accumulate(numbers * starts_chain)) % 2 == 0]
