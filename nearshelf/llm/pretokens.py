"""Pre-tokenize texts for a BPE model so that each distinct pre-token is encoded only once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from nearshelf.llm.arrays import lengths_to_offsets
from nearshelf.llm.texts import (
    to_binary_array,
    is_space,
    iter_text_chunks,
    get_utf8_buffers,
)

# Maps each pre-token (UTF-8 bytes) to a list of token ids.
Merger = Callable[[pa.Array], pa.ListArray]

# Split patterns for byte-level tokenizers that keep or drop whitespace, respectively.
KEEP_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_SPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(0x100)
)
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}

_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Matches anything outside the Latin and common punctuation ranges, where category, case and
# normal form are stable across Unicode versions.
_UNSAFE_CHAR_PATTERN = r"[^\x{0}-\x{24f}\x{2010}-\x{2027}]"

MAX_CACHE_BYTES = 10 * 2**20
# Bytes of text whose uncached segments are encoded together, regardless of Spark's batch size.
_GROUP_BYTES = 12 * 2**20
_CHUNK_BYTES = 2**20
_SEGMENT_BATCH_SIZE = 20_000


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


def get_split_pattern(spec: dict[str, Any]) -> str | None:
    """Return the split pattern of a tokenizer spec, or None if the spec is unsupported."""
    steps = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    special_tokens_supported = all(
        regex.fullmatch(r"[^\s.,]+", token["content"])
        and not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in spec["added_tokens"]
    )
    if (
        spec["model"]["type"] != "BPE"
        or spec["model"].get("dropout")
        or not special_tokens_supported
    ):
        return None
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern, allowed_normalizers = KEEP_SPACE_PATTERN, [_NFC, _LOWERCASE]
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == DROP_SPACE_PATTERN
        ):
            allowed_normalizers = [_NFC, _LOWERCASE, _WHITESPACE_NORMALIZER]
        case _:
            return None
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    return pattern if all(step in allowed_normalizers for step in normalizers) else None


def _get_stage_steps(
    stage: dict[str, Any] | None, sequence_key: str
) -> list[dict[str, Any]]:
    return [] if stage is None else stage.get(sequence_key, [stage])


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries both patterns guarantee; return the segments and per-text offsets.

    A boundary falls before ASCII whitespace that follows non-whitespace, and between an ASCII
    letter and a period or comma. A segment is therefore usually a word with its leading space.
    """
    data, offsets = get_utf8_buffers(texts)
    is_whitespace = is_space(data)
    # Non-ASCII whitespace has the UTF-8 lead byte C2 or, if three bytes long, E1, E2 or E3.
    may_end_space = is_whitespace.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_space[:-1]) | (
        is_period_or_comma[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class SegmentEncoder:
    """Encodes texts by segment, caching the token ids of the most frequently used segments."""

    def __init__(self, spec: dict[str, Any], merge: Merger) -> None:
        self._merge = merge
        self._find_pieces = regex.compile(get_split_pattern(spec)).findall
        self._lower = _LOWERCASE in _get_stage_steps(spec["normalizer"], "normalizers")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._front = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = regex.compile(r"(\L<specials>)", specials=list(self._specials))
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one chunk of texts at a time."""
        for group in iter_text_chunks(texts, _GROUP_BYTES):
            yield from self._encode_group(texts[group])
            self._forget_rare()
            # Arrow's pool retains freed memory, and the worker is reused in later stages.
            pa.default_memory_pool().release_unused()

    def _encode_group(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        segmented = [
            split_into_segments(texts[chunk])
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        ]
        codes = self._learn([segments for segments, _ in segmented])
        for segments, offsets in segmented:
            yield concat_lists(self._ids.take(codes[: len(segments)]), offsets)
            codes = codes[len(segments) :]

    def _learn(self, segment_chunks: list[pa.Array]) -> np.ndarray:
        """Encode and cache any uncached segments, and return every segment's cache index."""
        if not any(map(len, segment_chunks)):
            return np.zeros(0, np.int32)
        n_cached = len(self._segments)
        dict_encoded = pa.chunked_array(
            [self._segments, *segment_chunks]
        ).dictionary_encode()
        segments = dict_encoded.chunks[-1].dictionary
        codes = np.concatenate(
            [chunk.indices.to_numpy() for chunk in dict_encoded.chunks]
        )[n_cached:]
        del dict_encoded
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(segments[n_cached:].view(pa.string()))]
        )
        use_counts = np.pad(self._uses, (0, len(segments) - n_cached))
        np.add.at(use_counts, codes, 1)
        self._segments, self._ids, self._uses = segments, ids, use_counts
        return codes

    def _forget_rare(self) -> None:
        sizes = np.diff(get_utf8_buffers(self._segments)[1])
        if sizes.sum() > MAX_CACHE_BYTES:
            order = np.argsort(-self._uses, kind="stable")
            keep_indices = np.sort(order[np.cumsum(sizes[order]) <= MAX_CACHE_BYTES])
            self._segments, self._ids = self._segments.take(
                keep_indices
            ), self._ids.take(keep_indices)
            self._uses = self._uses[keep_indices]

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments, splitting by regex where safe and by the full pipeline otherwise."""
        needs_fallback = pc.match_substring_regex(segments, _UNSAFE_CHAR_PATTERN)
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(segments, special_token)
            )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        pretokens, counts, special_matches = [pa.array([], pa.binary())], [], []
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            texts = segments[start : start + _SEGMENT_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            splits = list(
                map(self._find_pieces, map(str.lower, texts) if self._lower else texts)
            )
            for row in np.flatnonzero(needs_fallback[start : start + len(texts)]):
                parts = list(self._split_odd(texts[row]))
                special_matches += [
                    (start + row, i, p)
                    for i, p in enumerate(parts)
                    if isinstance(p, int)
                ]
                splits[row] = [b"" if isinstance(part, int) else part for part in parts]
            counts.extend(map(len, splits))
            pretokens.append(pa.array(list(chain.from_iterable(splits)), pa.binary()))
        dict_encoded = pa.concat_arrays(pretokens).dictionary_encode()
        codes = dict_encoded.indices.to_numpy().copy()
        offsets = lengths_to_offsets(np.array(counts, np.int64))
        for match_index, (row, position, _) in enumerate(special_matches):
            codes[offsets[row] + position] = len(dict_encoded.dictionary) + match_index
        special_ids = pa.array(
            [[token_id] for *_, token_id in special_matches], self._ids.type
        )
        ids = pa.concat_arrays([self._merge(dict_encoded.dictionary), special_ids])
        return concat_lists(ids.take(codes), offsets)

    def _split_odd(self, segment: str) -> Iterator[bytes | int]:
        """Pre-tokenize an arbitrary segment, yielding special tokens as ids and others as bytes."""
        for part in self._special.split(segment) if self._specials else [segment]:
            if part in self._specials:
                yield self._specials[part]
                continue
            if self._front.normalizer:
                part = self._front.normalizer.normalize_str(part)
            for pretoken, _ in self._front.pre_tokenizer.pre_tokenize_str(part):
                yield token_to_bytes(pretoken)
