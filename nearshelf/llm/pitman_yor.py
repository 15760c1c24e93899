"""Score texts under a hierarchical Pitman-Yor language model (Teh, 2006) of a whole corpus.

In the Chinese restaurant process, each context word has a restaurant whose customers are the words
that follow it. Each of its tables is a customer in the shared root restaurant, which has a uniform
base distribution.

The corpus is not pruned or subsampled, and neither the bigrams nor the vocabulary need to fit on
one machine. Words are identified by a 61-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.arrays import owners
from nearshelf.llm.lexicon import rank_frequent_words
from nearshelf.llm.parcels import SCHEMA, map_shards, concat_parts, unpack
from nearshelf.llm.predictive import SCORE_FIELDS, Posterior, Scorer
from nearshelf.llm.restaurants import (
    ParcelKind,
    PitmanYorParams,
    RestaurantSampler,
    RootRestaurant,
)
from nearshelf.llm.texts import clean_text_column
from nearshelf.operators.frames import union_all
from nearshelf.sources.scratch import materialize_table

# Smaller shards are not worth the task overhead, even when cores are idle.
_MIN_SHARD_TOKENS = 100_000


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model's materialized shards and the scorer that queries them."""

    parcels: DataFrame
    scorer: Scorer

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.scorer.posterior.train_tokens


def fit_pitman_yor(
    docs: DataFrame,
    params: PitmanYorParams = PitmanYorParams(),
    *,
    text_col: str = "text",
) -> PitmanYorModel:
    """Count all bigrams and sample their seating arrangements by blocked Gibbs sampling.

    Each sweep resamples the word restaurants given the root, then the root given their tables.
    Singleton bigrams have only one arrangement and are skipped. Null texts are treated as empty,
    and texts are not deduplicated. With no texts, every token is unknown and has probability 1.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(clean_text_column(text_col).alias("text"))
    ranked_signatures, n_tokens = rank_frequent_words(texts, params.ranked_words)
    parallelism = min(sc.defaultParallelism, n_tokens // _MIN_SHARD_TOKENS)
    n_shards = max(math.ceil(n_tokens / params.shard_tokens), parallelism, 1)
    sampler = RestaurantSampler(params, n_shards, sc.broadcast(ranked_signatures))

    counts = texts.mapInArrow(sampler.count_pairs, SCHEMA)
    bigrams = _store(map_shards(counts, n_shards, sampler.gather_pairs))
    words = _store(
        map_shards(
            _filter_by_kind(bigrams, ParcelKind.MENTIONS),
            n_shards,
            sampler.gather_words,
        )
    )

    root = None
    states = []
    roots = []
    retained_sweeps = []
    for sweep in range(params.burn_in + params.samples):
        inputs = union_all([*states, _filter_by_kind(bigrams, ParcelKind.REPEATED)])
        table_counts = map_shards(
            inputs, n_shards, partial(sampler.seat_pairs, sweep, root)
        )
        inputs = words.unionByName(table_counts)
        sweep_result = _store(
            map_shards(inputs, n_shards, partial(sampler.seat_words, sweep, root))
        )
        root = RootRestaurant(
            *_rows(sweep_result, ParcelKind.TOTALS, 3).sum(axis=1).tolist()
        )
        states = [_filter_by_kind(sweep_result, ParcelKind.STATES)]
        if sweep >= params.burn_in:
            roots.append(root)
            retained_sweeps.append(sweep_result)

    samples = union_all(retained_sweeps)
    profile_inputs = union_all(
        [
            words,
            _filter_by_kind(samples, ParcelKind.SAMPLED_WORDS),
            _filter_by_kind(bigrams, ParcelKind.MENTIONS),
        ]
    )
    profiles = _store(map_shards(profile_inputs, n_shards, sampler.profile_words))
    shard_tokens = _count_tokens_per_shard(bigrams, n_shards)
    posterior = Posterior(sampler, roots, int(shard_tokens.sum()))
    terms = _collect_ranked_terms(posterior, profiles, len(ranked_signatures))
    replica_counts = (
        np.rint(shard_tokens / max(shard_tokens.mean(), 1)).clip(1).astype(np.int64)
    )
    kinds = (
        ParcelKind.PROFILES,
        ParcelKind.REPEATED,
        ParcelKind.SINGLES,
        ParcelKind.SEATS,
    )
    return PitmanYorModel(
        _filter_by_kind(union_all([profiles, bigrams, samples]), *kinds),
        Scorer(posterior, sc.broadcast(terms), sc.broadcast(replica_counts)),
    )


def score_texts(
    docs: DataFrame,
    model: PitmanYorModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per ID.

    Tokens are the words plus an end-of-text token, so a null or empty text has one token.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under
    an add-one unigram model of the same corpus. Rows that share an ID are summed as one document,
    and rows with a null ID are dropped. Packed bigrams are shuffled instead of the raw text.
    """
    scorer = model.scorer
    replica_counts = model.scorer.lanes.value
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    queries = texts.filter(F.col("id").isNotNull()).mapInArrow(scorer.ask, SCHEMA)

    # This table has one row per task, so it is small enough to broadcast.
    tasks = pa.table(
        {"shard": owners(replica_counts), "task": np.arange(replica_counts.sum())}
    )
    tasks = docs.sparkSession.createDataFrame(tasks, "shard int, task int")
    replicas = model.parcels.join(F.broadcast(tasks), "shard").withColumn(
        "shard", F.col("task")
    )
    partial_sums = map_shards(
        queries.unionByName(replicas.drop("task")),
        int(replica_counts.sum()),
        scorer.answer,
    )
    return (
        map_shards(partial_sums, len(replica_counts), scorer.add_up, SCORE_FIELDS)
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
        .withColumnRenamed("id", id_col)
    )


def _collect_ranked_terms(
    posterior: Posterior, profiles: DataFrame, n_ranked: int
) -> np.ndarray:
    """Collect ``word_terms`` indexed by rank, with a final column of zeros for unranked words."""
    n_columns = 2 + 3 * len(posterior.roots)
    terms = np.zeros((3, n_ranked + 1))
    terms[:, :n_ranked] = posterior.word_terms(np.zeros((n_columns, 1), np.int64))
    for (payload,) in (
        _filter_by_kind(profiles, ParcelKind.RANKED).select("payload").collect()
    ):
        rows = unpack(payload)
        terms[:, rows[0]] = posterior.word_terms(rows)
    return terms


def _count_tokens_per_shard(bigrams: DataFrame, n_shards: int) -> np.ndarray:
    token_counts = np.zeros(n_shards, np.int64)
    for shard, payload in (
        _filter_by_kind(bigrams, ParcelKind.TOTALS).select("shard", "payload").collect()
    ):
        token_counts[shard] = unpack(payload).item()
    return token_counts


def _store(parcels: DataFrame) -> DataFrame:
    return materialize_table(parcels, partition_by=["kind"])


def _filter_by_kind(parcels: DataFrame, *kinds: ParcelKind) -> DataFrame:
    return parcels.filter(F.col("kind").isin([int(kind) for kind in kinds]))


def _rows(parcels: DataFrame, kind: ParcelKind, n_columns: int) -> np.ndarray:
    payloads = _filter_by_kind(parcels, kind).select("payload").collect()
    return concat_parts((unpack(payload) for (payload,) in payloads), n_columns)
