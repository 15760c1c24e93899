"""Tests for Pitman-Yor sampling against exact enumeration, and scoring against closed forms."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearshelf.llm import queries, seating
from nearshelf.llm.parcels import pack_parcels, unpack
from nearshelf.llm.pitman_yor import fit_pitman_yor, score_texts
from nearshelf.llm.restaurants import PitmanYorParams
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    split_lowercase_words,
    prose,
)
from tests.support.frames import assert_same_rows, make_df, read_table_rows

NUM_DRAWS = 40_000
KEYS = seating.mix_keys(np.arange(NUM_DRAWS), 5)
SINGLE_SAMPLE_PARAMS = {"burn_in": 1, "samples": 1}


def reference_tokenise(text):
    return [*split_lowercase_words(text), None]


def unigram_baseline(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in reference_tokenise(text)
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in reference_tokenise(text)]
        score = math.fsum(math.log10((n + 1) / denominator) for n in token_counts)
        yield len(token_counts), sum(n > 0 for n in token_counts), score


def table_count_probabilities(num_customers, discount, strength, parent_prob):
    """Return the exact table count distribution by enumerating all seating arrangements."""
    seatings, probs = [((), 1.0)], np.zeros(num_customers + 1)
    for _ in range(num_customers):
        with_new_table = [
            (s + (1,), p * (strength + discount * len(s)) * parent_prob)
            for s, p in seatings
        ]
        seatings = with_new_table + [
            (s[:n] + (size + 1,) + s[n + 1 :], p * (size - discount))
            for s, p in seatings
            for n, size in enumerate(s)
        ]
    for sizes, weight in seatings:
        probs[len(sizes)] += weight
    return probs / probs.sum()


def test_gibbs_sampler_converges_to_exact_table_count_distribution():
    discount = 0.6
    strength = 2.0
    parent_prob = 0.3
    table_counts = np.ones(NUM_DRAWS)
    for sweep in range(15):
        keys = seating.mix_keys(KEYS, sweep)
        weights = (
            discount
            * seating.draw_gamma(strength / discount + table_counts, keys)
            * parent_prob
        )
        table_counts = seating.draw_tables(
            np.full(NUM_DRAWS, 6), weights, discount, keys
        )
    expected = table_count_probabilities(6, discount, strength, parent_prob)
    assert np.bincount(table_counts, minlength=7) / NUM_DRAWS == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-9, 0.05, 1.0, 20.0, 300.0, 1e4, 1e12])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_draw_tables_matches_exact_mean_and_std_for_large_counts(weight, discount):
    num_customers = 2 * seating.TABULATED_CUSTOMERS
    support = np.arange(num_customers + 1)
    log_weights = seating.log_stirling_numbers(num_customers, discount)[
        -1
    ] + support * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ support
    table_counts = seating.draw_tables(
        np.full(NUM_DRAWS, num_customers), np.full(NUM_DRAWS, weight), discount, KEYS
    )
    assert table_counts.mean() == pytest.approx(mean, abs=1)
    assert table_counts.std() == pytest.approx(
        math.sqrt(probs @ (support - mean) ** 2), abs=0.5
    )


def test_parcel_round_trip_preserves_values_and_order():
    columns = np.array([[2**63 - 1, -(2**63), 0, 5], [0, 0, 0, 0], [-1, 2**40, 7, 1]])
    parcels = pack_parcels(1, np.array([4, 4, 2, 4]), *columns).to_pylist()
    unpacked = {
        parcel["shard"]: unpack(parcel["payload"]).tolist() for parcel in parcels
    }
    assert unpacked == {2: columns[:, [2]].tolist(), 4: columns[:, [0, 1, 3]].tolist()}


def test_scores_match_hand_computed_values_for_single_seating_corpus(spark):
    priors = {
        "discount": 0.5,
        "strength": 1.0,
        "root_discount": 0.25,
        "root_strength": 2.0,
    }
    model = fit_pitman_yor(
        documents(spark, ["a b"]), PitmanYorParams(**priors, **SINGLE_SAMPLE_PARAMS)
    )
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    unigram_prob = (1 - 0.25) / (2 + 3) + oov_prob
    bigram_prob = 0.25 + 0.75 * unigram_prob
    backoff = 0.75
    expected = {
        "A b": bigram_prob**3,
        "b a": (backoff * unigram_prob) ** 3,
        "z": backoff * oov_prob * unigram_prob,
    }
    scores = collect_sorted(score_texts(documents(spark, expected), model))
    assert [10**row.score for row in scores] == pytest.approx(list(expected.values()))
    assert scores[0].perplexity == pytest.approx(1 / bigram_prob)

    docs = make_df(
        spark, [(1, "z"), (1, "z"), (None, "z")], DOCUMENTS_SCHEMA
    ).withColumn("id", F.lit("x"))
    (aggregated,) = score_texts(docs, model).collect()
    assert (aggregated.doc_id, aggregated.n_tokens) == (1, 4)
    assert aggregated.score == pytest.approx(2 * scores[2].score)


def test_next_token_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(4)
    train_texts = [
        " ".join(rng.choice(list("abc"), rng.integers(0, 9))) for _ in range(400)
    ]
    model = fit_pitman_yor(
        documents(spark, train_texts), PitmanYorParams(**SINGLE_SAMPLE_PARAMS)
    )
    # An out-of-vocabulary context has no counts, so the next token backs off to the root distribution.
    texts = [
        "",
        *"abcz",
        *(f"{first} {second}" for first in "abcz" for second in "abcz"),
    ]
    scores = collect_sorted(score_texts(documents(spark, texts), model))
    probs = np.array([10**row.score for row in scores])
    one_word_probs = probs[1:5]
    two_word_probs = probs[5:].reshape(4, 4)
    # These determine the probability of any longer text, so the total is a geometric series.
    transitions = two_word_probs / one_word_probs[:, None]
    assert probs[0] + one_word_probs @ np.linalg.inv(np.eye(4) - transitions) @ np.ones(
        4
    ) == pytest.approx(1)


def test_scores_do_not_depend_on_shards_ranks_or_partitions(spark):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), "hot pair " * 30_000]
    texts = [*train_texts, prose(99), "never seen before", LONG_TEXT]
    baseline = fit_pitman_yor(
        documents(spark, train_texts), PitmanYorParams(burn_in=1, samples=2)
    )
    sharded = PitmanYorParams(
        burn_in=1, samples=2, ranked_words=20, shard_tokens=12_000
    )
    sharded = fit_pitman_yor(documents(spark, train_texts).repartition(3), sharded)
    assert sharded.scorer.lanes.value.max() > 1
    expected = collect_sorted(score_texts(documents(spark, texts), baseline))
    assert_same_rows(
        score_texts(documents(spark, texts).repartition(3), sharded), expected, 1e-8
    )
    assert_same_rows(
        [row[1:4] for row in expected], list(unigram_baseline(train_texts, texts))
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_pitman_yor(
        documents(spark, []), PitmanYorParams(**SINGLE_SAMPLE_PARAMS)
    )
    scores_df = score_texts(documents(spark, [None, "two words"]), model)
    assert collect_sorted(scores_df) == [
        (0, 1, 0, 0.0, 0.0, 1.0),
        (1, 3, 0, 0.0, 0.0, 1.0),
    ]


def test_query_beats_unigram_baseline_on_held_out_documents(spark, shop_dir):
    texts = dict(sorted(read_table_rows(shop_dir, "documents", "doc_id", "text")))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    train_texts = [
        text for text, is_held_out in zip(texts.values(), held_out) if not is_held_out
    ]
    total_tokens = sum(len(reference_tokenise(text)) for text in train_texts)
    rows = collect_sorted(queries.language_model_scores(spark, shop_dir))
    expected = zip(texts, held_out, unigram_baseline(train_texts, texts.values()))
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, is_held_out, n, num_known, total_tokens, base_score)
            for doc_id, is_held_out, (n, num_known, base_score) in expected
        ],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
