"""Predictive probabilities of a fitted Pitman-Yor model, averaged over its Gibbs samples.

Probabilities are expressed in back-off form. An unseen bigram's probability is the context's mean
back-off weight times the word's mean root probability. Each token appears once as a word and once
as a context, so this part of the score is a sum over individual tokens. An observed bigram adds a
log-probability gain that raises it to its own mean predictive probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from nearshelf.llm.arrays import lengths_to_offsets, factorize_sorted, stable_argsort
from nearshelf.llm.lexicon import END_TOKEN_ID, MIN_SIGNATURE
from nearshelf.llm.parcels import (
    ParcelReader,
    rebatch_parts,
    pack_parcels,
    concat_parts,
)
from nearshelf.llm.restaurants import (
    ParcelKind,
    RestaurantSampler,
    RootRestaurant,
    encode_pair_keys,
    decode_pair_keys,
    sum_by_key,
)
from nearshelf.llm.seating import mix_keys

SCORE_FIELDS = (
    "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Partial scores are fixed-point integers in this unit, so their sum is order-independent.
_SCORE_UNIT = 2.0**-32
# Sentinel context for unigram-only queries.
_NO_CONTEXT = END_TOKEN_ID - 1


@dataclass(frozen=True)
class Posterior:
    """Converts sampled word and bigram counts into probabilities."""

    restaurants: RestaurantSampler
    roots: list[RootRestaurant]
    train_tokens: int

    def factors(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the back-off weight and root probability for each sample and word."""
        params = self.restaurants.params
        compute_root_probs = self.restaurants.root_chances
        context_tables, root_customers, root_tables = (
            profiles[start::3] for start in (2, 3, 4)
        )
        backoff = (params.strength + params.discount * context_tables) / (
            params.strength + profiles[1]
        )
        return backoff, np.array(
            list(map(compute_root_probs, self.roots, root_customers, root_tables))
        )

    def word_terms(self, profiles: np.ndarray) -> np.ndarray:
        """Return each word's per-token contribution to the unknown count, baseline and score."""
        backoff, root_probs = self.factors(profiles)
        add_one_probs = (profiles[1] + 1) / (
            self.train_tokens + self.roots[0].dishes + 1
        )
        backoff_terms = backoff.mean(axis=0) * root_probs.mean(axis=0)
        return np.array(
            [profiles[1] == 0, np.log10(add_one_probs), np.log10(backoff_terms)]
        )


class ShardModel:
    """In-memory lookup tables for one shard's words and bigrams."""

    def __init__(self, posterior: Posterior, reader: ParcelReader) -> None:
        params = posterior.restaurants.params
        profiles = concat_parts(
            reader.parts(ParcelKind.PROFILES), 2 + 3 * params.samples
        )
        self._words = pd.Index(profiles[0])
        # A lookup miss returns -1, which selects this final column of zeros for unseen words.
        profiles = np.pad(profiles, [(0, 0), (0, 1)])
        self._terms = posterior.word_terms(profiles)
        backoff, root_probs = posterior.factors(profiles)
        keys, gains = [np.zeros(0, np.int64)], []

        def add_bigrams(
            rarer_ids: np.ndarray,
            other_keys: np.ndarray,
            discounted_counts: np.ndarray | float,
        ) -> None:
            context, word = map(
                self._words.get_indexer, decode_pair_keys(rarer_ids, other_keys)
            )
            weight = backoff.take(context, axis=1)
            root_prob = root_probs.take(word, axis=1)
            mean_prob = discounted_counts / (params.strength + profiles[1][context]) + (
                weight * root_prob
            ).mean(0)
            keys.append(self._key(context, word))
            gains.append(np.log10(mean_prob / (weight.mean(0) * root_prob.mean(0))))

        *repeated_keys, counts = sum_by_key(
            concat_parts(reader.parts(ParcelKind.REPEATED), 3), 2
        )
        for singleton_keys in reader.parts(ParcelKind.SINGLES):
            add_bigrams(*singleton_keys, 1 - params.discount)
        table_counts = np.zeros_like(counts)
        for indices, sampled_counts in reader.parts(ParcelKind.SEATS):
            table_counts[indices] += sampled_counts
        add_bigrams(
            *repeated_keys, counts - params.discount * table_counts / params.samples
        )
        self._pairs = pd.Index(np.concatenate(keys))
        self._gains = np.concatenate([*gains, [0]])

    def answer(self, queries: np.ndarray) -> np.ndarray:
        """Map QUESTIONS rows to SUMS of bigram gains and this shard's unranked word terms."""
        rarer_ids, other_keys, doc_ids = queries
        context, word = map(
            self._words.get_indexer, decode_pair_keys(rarer_ids, other_keys)
        )
        ids, doc_codes = factorize_sorted(doc_ids)
        local_unranked = np.flatnonzero(
            (other_keys & 1 == 1) & (rarer_ids >= MIN_SIGNATURE)
        )
        sums = [
            np.bincount(
                doc_codes[local_unranked], terms[word[local_unranked]], len(ids)
            )
            for terms in self._terms
        ]
        gains = self._gains[self._pairs.get_indexer(self._key(context, word))]
        return _to_partial_sums(
            ids, 0 * ids, sums[0], sums[1], sums[2] + np.bincount(doc_codes, gains)
        )

    def _key(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return context * (len(self._words) + 1) + word


@dataclass(frozen=True)
class Scorer:
    """The stages of distributed scoring.

    Hot shards are replicated across tasks to reduce skew. ``lanes`` holds the replica counts.
    """

    posterior: Posterior
    ranked_terms: Broadcast
    lanes: Broadcast

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map texts to bigram queries (QUESTIONS) and partial sums for ranked words (SUMS)."""
        sampler = self.posterior.restaurants
        replica_counts = self.lanes.value
        shard_to_task = (
            lengths_to_offsets(replica_counts)[:-1]
            + TaskContext.get().partitionId() % replica_counts
        )
        partial_sums = []

        def build_queries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for chunk, words, lengths in sampler.lexicon.tokens(batch["text"]):
                ids, starts = (
                    batch["id"][chunk].to_numpy(),
                    lengths_to_offsets(lengths)[:-1],
                )
                terms = (
                    values.take(words, mode="clip")
                    for values in self.ranked_terms.value
                )
                partial_sums.append(
                    _to_partial_sums(
                        ids, lengths, *(np.add.reduceat(t, starts) for t in terms)
                    )
                )
                contexts = np.roll(words, 1)
                doc_ids = np.repeat(ids, lengths)
                yield np.array([*encode_pair_keys(contexts, words), doc_ids])
                # An unranked word needs a unigram query if its bigram is sharded by the context.
                needs_unigram = (words >= MIN_SIGNATURE) & (contexts > words)
                yield np.array(
                    [
                        *encode_pair_keys(_NO_CONTEXT, words[needs_unigram]),
                        doc_ids[needs_unigram],
                    ]
                )

        queries = chain.from_iterable(map(build_queries, batches))
        for block in rebatch_parts(queries, sampler.block_rows):
            block = block.take(stable_argsort(factorize_sorted(block[0])[1]), axis=1)
            yield pack_parcels(
                ParcelKind.QUESTIONS,
                shard_to_task.take(block[0] % sampler.shards),
                *block,
            )
            rows = concat_parts(partial_sums, 5)
            partial_sums.clear()
            yield pack_parcels(
                ParcelKind.SUMS, shard_to_task.take(self._home(rows[0])), *rows
            )

    def answer(self, reader: ParcelReader) -> Iterator[pa.RecordBatch]:
        """Score a shard's QUESTIONS and merge its SUMS, emitting one row per document and block."""
        model = ShardModel(self.posterior, reader)
        block_rows = self.posterior.restaurants.block_rows
        results = map(
            model.answer,
            rebatch_parts(reader.parts(ParcelKind.QUESTIONS), block_rows // 4),
        )
        for block in rebatch_parts(
            chain(results, reader.parts(ParcelKind.SUMS)), block_rows // 2
        ):
            sums = sum_by_key(block, 1)
            yield pack_parcels(ParcelKind.SUMS, self._home(sums[0]), *sums)

    def add_up(self, reader: ParcelReader) -> Iterator[pa.RecordBatch]:
        """Aggregate SUMS into one ``SCORE_FIELDS`` row per document."""
        sums = self.posterior.restaurants.sum_parts(
            reader.parts(ParcelKind.SUMS), 5, keys=1
        )
        ids, n_tokens, n_unknown, base_score, score = sums
        yield pa.record_batch(
            {
                "id": ids,
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_unknown,
                "base_score": -base_score * _SCORE_UNIT,
                "score": -score * _SCORE_UNIT,
            }
        )

    def _home(self, ids: np.ndarray) -> np.ndarray:
        return (mix_keys(ids, 0) % self.posterior.restaurants.shards).astype(np.int64)


def _to_partial_sums(
    ids: np.ndarray, n_tokens: np.ndarray, n_unknown: np.ndarray, *scores: np.ndarray
) -> np.ndarray:
    fixed_point_scores = [np.rint(-score / _SCORE_UNIT) for score in scores]
    return np.array(
        [
            column.astype(np.int64)
            for column in (ids, n_tokens, n_unknown, *fixed_point_scores)
        ]
    )
