"""Language-independent text counts and line features for boilerplate detection."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from nearshelf.llm.arrays import count_per_row, owners, find_run_starts
from nearshelf.llm.texts import to_binary_array, split_words, get_utf8_buffers

# Characters typical of spam and markup, and the ASCII characters that can end a sentence.
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"')"

# The weight of each line feature before training. Positive weights indicate content.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "log_words": 0.8,
    "ends_sentence": 1.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -4.0,
    "upper_case_share": -4.0,
    "digit_share": -4.0,
    "is_duplicate": -1.0,
    "repeated_window_share": -2.0,
    "stutter_share": -8.0,
}


class TextMetrics(NamedTuple):
    """Per-text ``counts``, plus ``features`` and ``line_words`` for each non-blank line.

    ``offsets`` gives the range of lines that belongs to each text.
    """

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    offsets: np.ndarray


def measure(texts: pa.Array) -> TextMetrics:
    """Compute metrics for full texts, splitting words on ASCII whitespace and lines on LF."""
    data, offsets = get_utf8_buffers(texts)
    words, word_starts = split_words(data, offsets)
    word_bytes, word_byte_offsets = get_utf8_buffers(words)
    text_word_offsets = np.searchsorted(word_starts, offsets)
    in_repeated_trigram, repeats_previous = _flag_repeated_words(
        words, owners(np.diff(text_word_offsets))
    )

    newlines = np.flatnonzero(data == ord("\n"))
    boundaries = np.union1d(offsets, newlines + 1)
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(word_starts, boundaries)))
    line_starts = np.append(boundaries[nonblank_lines], len(data))
    text_line_offsets = np.searchsorted(line_starts[:-1], offsets)
    lines = to_binary_array(
        np.delete(data, newlines), boundaries - np.searchsorted(newlines, boundaries)
    ).take(nonblank_lines)
    is_duplicate = pd.Index(
        _pack_pair(owners(np.diff(text_line_offsets)), _dictionary_encode(lines))
    ).duplicated()

    line_word_offsets = np.searchsorted(word_starts, line_starts)
    line_byte_offsets = word_byte_offsets[line_word_offsets]
    n_words = np.diff(line_word_offsets)
    n_characters = np.diff(line_byte_offsets) - count_per_row(
        word_bytes & 0xC0 == 0x80, line_byte_offsets
    )
    n_symbols = count_per_row(_is_in_charset(word_bytes, SYMBOLS), line_byte_offsets)
    features = {
        "bias": np.ones(len(n_words)),
        "log_words": np.log(np.minimum(n_words, 50)),
        "ends_sentence": _is_in_charset(
            word_bytes[line_byte_offsets[1:] - 1], SENTENCE_ENDS
        ),
        "symbols_per_word": np.minimum(n_symbols / n_words, 1),
        "is_duplicate": is_duplicate,
        "repeated_window_share": count_per_row(in_repeated_trigram, line_word_offsets)
        / n_words,
        "stutter_share": count_per_row(repeats_previous, line_word_offsets) / n_words,
    }
    for name, charset, denominator in (
        ("exclamations_per_word", "!", n_words),
        ("upper_case_share", string.ascii_uppercase, n_characters),
        ("digit_share", string.digits, n_characters),
    ):
        n_matches = count_per_row(
            _is_in_charset(word_bytes, charset), line_byte_offsets
        )
        features[name] = np.minimum(n_matches / denominator, 1)
    counts = {
        "n_words": np.diff(text_word_offsets),
        "word_chars": sum_per_text(n_characters, text_line_offsets),
        "n_symbols": sum_per_text(n_symbols, text_line_offsets),
        "n_dup_lines": count_per_row(is_duplicate, text_line_offsets),
        "n_repeat_words": count_per_row(in_repeated_trigram, text_word_offsets),
    }
    feature_matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
    return TextMetrics(counts, feature_matrix, n_words, text_line_offsets)


def sum_per_text(line_counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum per-line counts for each text."""
    return np.diff(np.append(0, np.cumsum(line_counts))[offsets])


def _flag_repeated_words(
    words: pa.Array, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag words in a trigram repeated within their text, and words equal to the previous word."""
    codes = _dictionary_encode(words)
    repeats_previous = np.ones(len(codes), bool)
    repeats_previous[find_run_starts(_pack_pair(text_ids, codes))] = False
    trigram_keys = text_ids[:-2]
    for shifted_codes in (codes[:-2], codes[1:-1], codes[2:]):
        trigram_keys = _pack_pair(trigram_keys, shifted_codes)
    is_duplicate = pd.Index(trigram_keys).duplicated(keep=False)
    # Exclude trigrams that cross a text boundary, then recheck so they don't count as matches.
    is_duplicate &= text_ids[:-2] == text_ids[2:]
    is_duplicate[is_duplicate] = pd.Index(trigram_keys[is_duplicate]).duplicated(
        keep=False
    )
    in_repeated_trigram = np.zeros(len(codes), bool)
    for shift in range(3):
        in_repeated_trigram[shift : shift + len(is_duplicate)] |= is_duplicate
    return in_repeated_trigram, repeats_previous


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair into a collision-free integer key. ``second`` must fit in 31 bits."""
    radix = int(second.max(initial=0)) + 1
    if int(first.max(initial=0)) * radix >= 2**62:
        first = pd.factorize(first)[0]
    return first * radix + second


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in charset for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
