"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers as fit into each 64-bit word.

The top four bits of a word select the layout of the other 60. Values are encoded in word-aligned
blocks, so any range can be decoded without reading the preceding blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nearshelf.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector. A width of 0 encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Sentinel for the next entry in ``escapes``, which holds values that are negative or too large.
ESCAPE = 2**60 - 1
BLOCK_VALUES = 960

_SELECTOR_SHIFT = np.uint64(60)


class EncodedBlocks(NamedTuple):
    """Encoded values. The offsets mark the start of each block and the end of the last one."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode arbitrary signed 64-bit integers, greedily packing consecutive values into words."""
    values = values.astype(np.int64)
    escape_indices = np.flatnonzero(values.view(np.uint64) >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE
    bounds = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    best_selectors = _find_best_selectors(values)

    # Vectorised across blocks: each iteration advances every block by one word.
    is_word_start = np.zeros(len(values), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.int64)
        for slot in range(COUNTS[selector] if BITS[selector] else 0):
            payload |= values[positions + slot] << slot * BITS[selector]
        words[word_indices] |= payload.view(np.uint64)
    return EncodedBlocks(
        words,
        escapes,
        np.searchsorted(word_starts, bounds),
        np.searchsorted(escape_indices, bounds),
    )


def _find_best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block."""
    # The first selector that is wide enough for each value, with one row per block.
    min_selectors = np.full(
        -(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, len(BITS), np.uint8
    )
    selector_lookup = np.searchsorted(1 << BITS, np.arange(2**16), "right").astype(
        np.uint8
    )
    min_selectors[: len(values)] = selector_lookup.take(values, mode="clip")
    large_indices = np.flatnonzero(values >= len(selector_lookup))
    min_selectors[large_indices] = np.searchsorted(
        1 << BITS, values[large_indices], "right"
    )
    min_selectors = min_selectors.reshape(-1, BLOCK_VALUES)

    # If a selector fits, so do all later ones. Iterate from the last selector down, widening the
    # rolling maximum in ``min_selectors`` and decrementing the best selector on every fit.
    best_selectors = np.full(min_selectors.shape, len(BITS) - 1, np.uint8)
    window_size = 1
    for selector in reversed(range(len(BITS) - 1)):
        step = COUNTS[selector] - window_size
        window_size = COUNTS[selector]
        min_selectors = np.maximum(min_selectors[:, :-step], min_selectors[:, step:])
        fits = min_selectors <= selector
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    n_blocks = len(encoded.word_offsets) - 1
    start_block = min(start // BLOCK_VALUES, n_blocks)
    stop_block = n_blocks if stop is None else min(-(-stop // BLOCK_VALUES), n_blocks)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    word_starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(word_starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = word_starts[word_indices]
        payload = words[word_indices].view(np.int64)
        bits = BITS[selector]
        for slot in range(COUNTS[selector] if bits else 0):
            values[positions + slot] = (payload >> slot * bits) & ((1 << bits) - 1)
    escapes = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    values[values == ESCAPE] = escapes
    base_offset = start_block * BLOCK_VALUES
    return values[start - base_offset : None if stop is None else stop - base_offset]
