"""Per-shard steps for fitting and scoring the hierarchical Pitman-Yor model.

Word totals are partitioned by word id. Bigrams are partitioned by the rarer of their two words,
so the restaurant of a very frequent word is distributed across all shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from nearshelf.llm.arrays import factorize_sorted, find_run_starts, stable_argsort
from nearshelf.llm.lexicon import END_TOKEN_ID, MIN_SIGNATURE, Lexicon
from nearshelf.llm.parcels import (
    ParcelReader,
    rebatch_parts,
    pack_parcels,
    concat_parts,
)
from nearshelf.llm.seating import draw_gamma, draw_tables, mix_keys


class ParcelKind(IntEnum):
    """Parcel types and their columns, in Chinese restaurant process terms.

    For each word, ``own`` counts the tables in its restaurant and ``served`` counts the tables
    that serve it in any restaurant. Each served table is a customer of the root restaurant, and
    ``root`` counts the tables those customers occupy there.
    """

    WORDS = 1  # word, count, own and served table counts from singleton pairs
    SAMPLED_WORDS = (
        2  # index into the shard's words, own, served, root; tagged with the sample
    )
    STATES = 3  # word, own, served, root; sent to shards with repeated pairs containing the word
    PROFILES = 4  # word, count, and per sample own, served, root
    REPEATED = 5  # rarer word, partner, count
    SINGLES = (
        6  # rarer word, partner; for singleton pairs, which have exactly one table
    )
    SEATS = (
        7  # index into the shard's repeated pairs, table count; tagged with the sample
    )
    MENTIONS = 8  # partial aggregates for WORDS; tagged with the source shard
    TALLIES = 9  # word, own, served, from a shard's repeated pairs; tagged with the source shard
    COUNTS = 10  # rarer word, partner, count; for one batch of text
    TOTALS = 11  # one row of shard-level totals
    RANKED = 12  # the PROFILES of the ranked words
    QUESTIONS = 13  # rarer word, partner, document
    SUMS = 14  # document, tokens, unknown tokens, baseline score, score


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters for the word and root restaurants, and the number of Gibbs sweeps.

    ``ranked_words`` limits the broadcast size. ``shard_tokens`` limits task memory, at about 100
    bytes per token. Neither affects the results.
    """

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    ranked_words: int = 1_000_000
    shard_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError(f"Discounts must lie between 0 and 1: {self}")
        sizes = (self.samples, self.ranked_words, self.shard_tokens)
        if min(self.strength, self.root_strength, *sizes) <= 0 or self.burn_in < 1:
            raise ValueError(f"Strengths, sweeps and sizes must be positive: {self}")


class RootRestaurant(NamedTuple):
    """Counts for the root restaurant after a Gibbs sweep."""

    dishes: int
    customers: int
    tables: int


def encode_pair_keys(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode bigrams as (rarer word, partner): 2 * the other word, plus 1 if it is the context."""
    return np.maximum(contexts, words), np.minimum(contexts, words) << 1 | (
        contexts <= words
    )


def decode_pair_keys(
    rarer_words: np.ndarray, partners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_pair_keys`` back into (contexts, words)."""
    other_words = partners >> 1
    other_is_context = partners & 1 == 1
    return np.where(other_is_context, other_words, rarer_words), np.where(
        other_is_context, rarer_words, other_words
    )


def sum_by_key(rows: np.ndarray, n_key_cols: int) -> np.ndarray:
    """Group rows by their first ``n_key_cols`` columns and sum the rest, sorted by key."""
    keys = np.zeros(rows.shape[1], np.int64)
    for column in rows[:n_key_cols]:
        uniques, codes = factorize_sorted(column)
        keys = keys * len(uniques) + codes
    order = stable_argsort(keys)
    group_starts = find_run_starts(keys.take(order))
    aggregated = rows.take(order.take(group_starts), axis=1)
    for column in range(n_key_cols, len(rows)):
        aggregated[column] = np.add.reduceat(rows[column].take(order), group_starts)
    return aggregated


@dataclass(frozen=True)
class RestaurantSampler:
    """Model fitting steps. Each maps a shard's parcels, or a task's texts, to output parcels."""

    params: PitmanYorParams
    shards: int
    ranked: Broadcast

    @property
    def lexicon(self) -> Lexicon:
        """The mapping from words to ids."""
        return Lexicon(self.ranked.value)

    @property
    def block_rows(self) -> int:
        """The number of rows a task buffers before aggregating them."""
        return max(self.params.shard_tokens // 2, 1)

    def sum_parts(
        self, parts: Iterable[np.ndarray], n_cols: int, keys: int
    ) -> np.ndarray:
        """Run ``sum_by_key`` over a stream, keeping only distinct keys and one batch in memory."""
        totals = concat_parts([], n_cols)
        for batch in rebatch_parts(parts, self.block_rows):
            batch = np.hstack([totals, batch])
            totals = sum_by_key(batch, keys)
        return totals

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the bigrams in the input texts and emit COUNTS."""
        chunks = chain.from_iterable(
            self.lexicon.tokens(batch["text"]) for batch in batches
        )
        for (tokens,) in rebatch_parts(
            (tokens[None] for _, tokens, _ in chunks), self.block_rows
        ):
            pairs = encode_pair_keys(np.roll(tokens, 1), tokens)
            counts = sum_by_key(np.array([*pairs, np.ones_like(tokens)]), 2)
            yield pack_parcels(ParcelKind.COUNTS, counts[0] % self.shards, *counts)

    def gather_pairs(self, reader: ParcelReader) -> Iterator[pa.RecordBatch]:
        """Aggregate COUNTS into REPEATED, SINGLES, MENTIONS and TOTALS (shard token count)."""
        pairs = self.sum_parts(reader.parts(ParcelKind.COUNTS), 3, keys=2)
        is_singleton = pairs[2] == 1
        yield pack_parcels(ParcelKind.REPEATED, reader.shard, *pairs[:, ~is_singleton])
        yield pack_parcels(
            ParcelKind.SINGLES,
            reader.shard,
            pairs[0][is_singleton],
            pairs[1][is_singleton],
        )
        yield pack_parcels(ParcelKind.TOTALS, reader.shard, pairs[2].sum(keepdims=True))
        words, (context_indices, target_indices) = _index_words(
            *decode_pair_keys(*pairs[:2])
        )
        sums = [
            _sum_by_index(*args, len(words))
            for args in (
                (target_indices, pairs[2]),
                (context_indices, is_singleton),
                (target_indices, is_singleton),
            )
        ]
        yield pack_parcels(
            ParcelKind.MENTIONS, words % self.shards, words, *sums, tag=reader.shard
        )

    def gather_words(self, reader: ParcelReader) -> Iterator[pa.RecordBatch]:
        """Aggregate MENTIONS by word and emit WORDS."""
        yield pack_parcels(
            ParcelKind.WORDS,
            reader.shard,
            *self.sum_parts(reader.parts(ParcelKind.MENTIONS), 4, keys=1),
        )

    def seat_pairs(
        self, sweep: int, root: RootRestaurant | None, reader: ParcelReader
    ) -> Iterator[pa.RecordBatch]:
        """Resample repeated pairs' tables from STATES and REPEATED; emit TALLIES and SEATS."""
        params = self.params
        states = sum_by_key(concat_parts(reader.parts(ParcelKind.STATES), 4), 1)
        *pairs, counts = sum_by_key(
            concat_parts(reader.parts(ParcelKind.REPEATED), 3), 2
        )
        words, (context_indices, target_indices) = _index_words(
            *decode_pair_keys(*pairs)
        )
        if root is None:
            table_counts = np.ceil(counts**params.discount).astype(np.int64)
        else:
            keys = self._keys(words, sweep)
            gamma = draw_gamma(
                params.strength / params.discount + np.maximum(states[1], 1), keys
            )
            weights = (
                params.discount
                * gamma[context_indices]
                * self.root_chances(root, *states[2:])[target_indices]
            )
            table_counts = draw_tables(
                counts,
                weights,
                params.discount,
                mix_keys(keys[context_indices], keys[target_indices]),
            )
        table_sums = (
            _sum_by_index(indices, table_counts, len(words))
            for indices in (context_indices, target_indices)
        )
        yield pack_parcels(
            ParcelKind.TALLIES,
            words % self.shards,
            words,
            *table_sums,
            tag=reader.shard,
        )
        if (sample := sweep - params.burn_in) >= 0:
            yield pack_parcels(
                ParcelKind.SEATS,
                reader.shard,
                np.arange(len(table_counts)),
                table_counts,
                tag=sample,
            )

    def seat_words(
        self, sweep: int, root: RootRestaurant | None, reader: ParcelReader
    ) -> Iterator[pa.RecordBatch]:
        """Resample root tables from WORDS and TALLIES; emit STATES, SAMPLED_WORDS and TOTALS."""
        params = self.params
        words, _, own_tables, served_tables = sum_by_key(
            concat_parts(reader.parts(ParcelKind.WORDS), 4), 1
        )
        for sample, pair_tables in reader.take(ParcelKind.SEATS):
            yield pack_parcels(ParcelKind.SEATS, reader.shard, *pair_tables, tag=sample)
        requests = []
        for sender, (sender_words, partial_own, partial_served) in reader.take(
            ParcelKind.TALLIES
        ):
            indices = np.searchsorted(words, sender_words)
            own_tables[indices] += partial_own
            served_tables[indices] += partial_served
            requests.append(np.array([np.full(len(indices), sender), indices]))
        if root is None:
            root_tables = np.ones_like(served_tables)
        else:
            shape = np.array(
                [params.root_strength / params.root_discount + root.tables]
            )
            gamma = draw_gamma(shape, self._keys(np.array([END_TOKEN_ID - 1]), sweep))
            weights = np.repeat(
                params.root_discount * gamma / (root.dishes + 1), len(words)
            )
            keys = mix_keys(self._keys(words, sweep), END_TOKEN_ID)
            root_tables = draw_tables(
                served_tables, weights, params.root_discount, keys
            )
        states, (senders, indices) = np.array(
            [words, own_tables, served_tables, root_tables]
        ), concat_parts(requests, 2)
        yield pack_parcels(ParcelKind.STATES, senders, *states[:, indices])
        yield pack_parcels(
            ParcelKind.TOTALS,
            reader.shard,
            *np.c_[[len(words), served_tables.sum(), root_tables.sum()]],
        )
        if (sample := sweep - params.burn_in) >= 0:
            indices = np.arange(len(words))
            yield pack_parcels(
                ParcelKind.SAMPLED_WORDS, reader.shard, indices, *states[1:], tag=sample
            )

    def profile_words(self, reader: ParcelReader) -> Iterator[pa.RecordBatch]:
        """Merge WORDS and SAMPLED_WORDS into RANKED and PROFILES, routing PROFILES by MENTIONS."""
        words, counts, _, _ = sum_by_key(
            concat_parts(reader.parts(ParcelKind.WORDS), 4), 1
        )
        sampled_states = np.zeros((self.params.samples, 3, len(words)), np.int64)
        for sample, rows in reader.take(ParcelKind.SAMPLED_WORDS):
            sampled_states[sample][:, rows[0]] = rows[1:]
        profiles = np.vstack([words, counts, *sampled_states])
        yield pack_parcels(ParcelKind.PROFILES, reader.shard, *profiles)
        yield pack_parcels(
            ParcelKind.RANKED, reader.shard, *profiles[:, words < MIN_SIGNATURE]
        )
        requests = (
            np.array([np.full(rows.shape[1], sender), np.searchsorted(words, rows[0])])
            for sender, rows in reader.take(ParcelKind.MENTIONS)
            if sender != reader.shard
        )
        for senders, indices in rebatch_parts(
            requests, self.block_rows // len(profiles)
        ):
            yield pack_parcels(ParcelKind.PROFILES, senders, *profiles[:, indices])

    def root_chances(
        self, root: RootRestaurant, served_tables: np.ndarray, root_tables: np.ndarray
    ) -> np.ndarray:
        """Return root predictive probabilities, with a uniform base over words plus one unknown."""
        discount = self.params.root_discount
        strength = self.params.root_strength
        new_table_weight = (strength + discount * root.tables) / (root.dishes + 1)
        return (served_tables - discount * root_tables + new_table_weight) / (
            strength + root.customers
        )

    def _keys(self, words: np.ndarray, sweep: int) -> np.ndarray:
        return mix_keys(
            mix_keys(self.lexicon.signatures(words), self.params.seed), sweep
        )


def _index_words(
    contexts: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct words and each bigram's context and target indices into them."""
    words, codes = factorize_sorted(np.concatenate([contexts, targets]))
    return words, codes.reshape(2, -1)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
