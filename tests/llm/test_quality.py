"""Tests for the CRF line labeller against brute force, and quality rules on example and held-out texts."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearshelf.llm import crf
from nearshelf.llm.line_features import measure
from nearshelf.llm.quality import CRF_PRIOR, fit_line_labeller, evaluate_quality
from nearshelf.llm.queries import read_corpus_table
from tests.llm.samples import LONG_TEXT, collect_sorted, documents, prose, split_words
from tests.support.frames import make_df

TEXTS = st.lists(st.sampled_from([*" \n\r#é", "a ", "b ", "a\n"]), max_size=20).map(
    "".join
)


def plain_counts(text):
    words = split_words(text)
    trigrams = [words[n : n + 3] for n in range(len(words) - 2)]
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_counts_match_reference_implementation(texts):
    assert list(zip(*measure(pa.array(texts)).counts.values())) == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product([0, 1], repeat=7)))
    scores = paths @ (features @ model.weights)
    scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    decoded = crf.viterbi(
        model, np.vstack([features, features]), np.array([0, 7, 7, 14])
    )
    assert decoded.tolist() == paths[scores.argmax()].tolist() * 2
    probs = np.exp(scores - np.logaddexp.reduce(scores))
    unary, pairwise = crf.compute_marginals(model, features[:, None])
    assert unary[:, 0] == pytest.approx(probs @ paths)
    assert pairwise[0, 1] == pytest.approx(probs @ (np.diff(paths) == 1).sum(axis=1))


def test_fit_crf_learns_informative_feature_and_label_persistence():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((20, 300)) < 0.1, axis=0) % 2 == 1
    features = np.stack([2 * labels - 1, 0 * labels], axis=-1) + rng.normal(
        size=(20, 300, 2)
    )
    model = crf.fit_crf(
        features, labels, crf.LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    )
    assert model.weights == pytest.approx([2, 0], abs=0.25)
    persistence = np.trace(model.transitions) - np.trace(model.transitions[::-1])
    assert persistence == pytest.approx(2 * np.log(9), abs=0.5)


def test_evaluate_quality_applies_content_share_and_base_rules(spark):
    menu = "\n".join(f"item{n} | link{n} | more{n} | shop{n} >>" for n in range(10))
    distinct_words = [f"word{'s' * n}" for n in range(50)]
    half_repeated = (
        distinct_words[:25]
        + distinct_words[:25]
        + [word.title() for word in distinct_words]
    )
    expected = {
        f"{prose(1, 200)}\nThe end.\n{menu}": True,
        f"{prose(1, 40)}\n{menu}": False,
        " ".join(distinct_words): True,
        " ".join(distinct_words[1:]): False,
        " ".join(half_repeated): True,
        " ".join(half_repeated[:-1]): False,
        LONG_TEXT: True,
        " \n": False,
        None: False,
    }
    docs = documents(spark, [*expected] * 2).withColumn("kept", F.lit("replaced"))
    rows = collect_sorted(evaluate_quality(docs))
    assert [row.kept for row in rows] == [*expected.values()] * 2
    assert rows[0].content_lines[-12:] == [True] * 2 + [False] * 10
    assert rows[0].content_share == pytest.approx(202 / 282)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (2, 0), (99, 0)]]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [prose(1, 2000), prose(2), None])
    assert (
        fit_line_labeller(docs, make_df(spark, labels, "doc_id bigint, quality int"))
        is CRF_PRIOR
    )


def test_trained_labeller_classifies_held_out_documents(spark, shop_dir):
    docs, labels = (
        read_corpus_table(spark, shop_dir, name) for name in ("documents", "labels")
    )
    is_even = F.col("doc_id") % 2 == 0
    labeller = fit_line_labeller(docs, labels.filter(is_even))
    assert labeller is not CRF_PRIOR
    predictions_df = evaluate_quality(docs, labeller).join(
        labels.filter(~is_even), "doc_id"
    )
    rows = predictions_df.filter(F.col("n_words") >= 50).collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.95
