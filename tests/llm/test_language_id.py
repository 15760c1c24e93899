"""Tests for language identification: held-out accuracy and n-gram feature counts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearshelf.llm import language_id, queries
from nearshelf.llm.language_id import (
    LanguageParams,
    fit_language_model,
    identify_languages,
)
from tests.llm.samples import LONG_TEXT, collect_sorted, documents, prose
from tests.support.frames import make_df, read_table_rows

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages: the generated prose and its Cyrillic transliteration.
CYRILLIC = str.maketrans("abdefgiklmnorstuv", "абдефгиклмнорстув")


def make_bilingual_rows(num_latin=30, num_cyrillic=30):
    rows = [(prose(seed, 30), "lat") for seed in range(num_latin)]
    return rows + [
        (prose(seed, 30).lower().translate(CYRILLIC), "cyr")
        for seed in range(num_cyrillic)
    ]


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["abab", "", "Éé\n你", "b"]
    offsets, _, counts = language_id._count_ngrams(pa.array(texts), LanguageParams())
    for text, text_counts in zip(texts, np.split(counts, offsets[1:-1])):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngrams = Counter(
            padded[n : n + k] for k in (1, 2, 3) for n in range(len(padded) - k + 1)
        )
        assert sorted(text_counts) == sorted(ngrams.values())


def test_identify_languages_handles_edge_case_texts(spark):
    edge_cases = [
        (None, "lat"),
        ("123", "digits"),
        ("no label", None),
        *[(prose(1, 30), "lat")] * 50,
    ]
    model = fit_language_model(
        make_df(spark, make_bilingual_rows() + edge_cases, LABELLED_SCHEMA)
    )
    mostly_cyrillic = f"{prose(5, 10)} {LONG_TEXT.lower().translate(CYRILLIC)}"
    expected = {
        None: "und",
        "": "und",
        "12 + 3 🙂": "und",
        LONG_TEXT: "lat",
        mostly_cyrillic: "cyr",
    }
    docs = documents(spark, expected).withColumns(
        {"score": F.lit("x"), "lang": F.lit("cyr")}
    )
    rows = collect_sorted(identify_languages(docs, model))
    assert model.languages == ["cyr", "lat"]
    assert [row.lang_pred for row in rows] == list(expected.values())
    assert [row.score for row in rows[:3]] == [0, 0, 0] and 0.9 < rows[3].score <= 1


def test_small_sample_includes_rare_language_and_uses_full_corpus_idf(spark):
    train_df = make_df(spark, make_bilingual_rows(300, 2), LABELLED_SCHEMA)
    model = fit_language_model(train_df, LanguageParams(sample_texts=12))
    repartitioned_model = fit_language_model(
        train_df.repartition(3), LanguageParams(sample_texts=12)
    )
    assert model.languages == ["cyr", "lat"]
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert model.idf.max() == pytest.approx(1 + np.log(303))


def test_stronger_l1_penalty_gives_sparser_weights(spark):
    train_df = make_df(spark, make_bilingual_rows(), LABELLED_SCHEMA)
    dense, sparse = (
        fit_language_model(train_df, LanguageParams(l1=l1)) for l1 in (0.0, 0.3)
    )
    assert 1 < sparse.weights.shape[1] < dense.weights.shape[1] / 3


def test_scores_are_calibrated_with_20_percent_label_noise(spark):
    rng = np.random.default_rng(0)
    flipped_labels = {"lat": "cyr", "cyr": "lat"}
    rows = make_bilingual_rows(900, 900)
    rows = [
        (text, flipped_labels[lang] if rng.random() < 0.2 else lang)
        for text, lang in rows
    ]
    docs = make_df(spark, rows, LABELLED_SCHEMA)
    avg_score_df = identify_languages(docs, fit_language_model(docs)).agg(
        F.avg("score")
    )
    assert avg_score_df.first()[0] == pytest.approx(0.8, abs=0.05)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("ka", "lat")], ("lat", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["lo"]), model).first()[2:] == answer


def test_query_identifies_languages_of_held_out_documents(spark, shop_dir):
    languages = dict(read_table_rows(shop_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, shop_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )
