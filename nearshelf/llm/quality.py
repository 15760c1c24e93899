"""Document quality filter that uses a CRF to label each line as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.crf import LinearChainCRF, fit_crf, viterbi
from nearshelf.llm.line_features import PRIOR_WEIGHTS, measure, sum_per_text
from nearshelf.llm.texts import annotate, clean_text_column, iter_text_chunks
from nearshelf.sources.scratch import materialize_table

# Label 1 is content and label 0 is boilerplate. Adjacent lines tend to share a label.
CRF_PRIOR = LinearChainCRF(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))

_CHUNK_BYTES = 2**18
_EXCERPT_LINES = 6
_SEQUENCE_LINES = 24


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LinearChainCRF:
    """Train the line labeller from documents that ``labels`` marks as good (1) or bad (0).

    Each line inherits its document's label. Short excerpts are concatenated in random order so
    that the CRF also sees transitions between content and boilerplate. ``sample_size`` caps both
    the documents read and the excerpts used. Null labels are ignored, and a document with
    conflicting labels counts as bad. Returns ``CRF_PRIOR`` unless both classes are present.
    """
    join_key = F.col(id_col).alias("id")
    doc_labels = materialize_table(
        labels.select(join_key, (F.col(label_col).cast("int") > 0).alias("good"))
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .join(docs.select(join_key).distinct(), "id")
    )
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(max(doc_labels.count(), 1)))
    sampled_labels = (
        doc_labels.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
    )
    sampled_docs = docs.select(
        join_key, clean_text_column(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    excerpts = (
        _extract_excerpts(sampled_docs.distinct())
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    feature_lists = excerpts["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, len(CRF_PRIOR.weights))
    n_lines = feature_lists.value_lengths().to_numpy() // len(CRF_PRIOR.weights)
    line_labels = np.repeat(excerpts["good"].to_numpy(), n_lines)
    n_sequences = len(line_labels) // _SEQUENCE_LINES
    line_indices = (
        np.arange(n_sequences * _SEQUENCE_LINES).reshape(n_sequences, _SEQUENCE_LINES).T
    )
    if line_labels[line_indices].all() or not line_labels[line_indices].any():
        return CRF_PRIOR
    return fit_crf(features[line_indices], line_labels[line_indices], CRF_PRIOR)


def _extract_excerpts(sampled_docs: DataFrame) -> DataFrame:
    """Return one row per excerpt: flattened ``features``, ``good`` and random sort key ``draw``."""
    n_features = len(CRF_PRIOR.weights)

    def extract_features(texts: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            line_stats = measure(texts[chunk])
            offsets = (line_stats.offsets * n_features).astype(np.int32)
            yield {
                "features": pa.ListArray.from_arrays(
                    offsets, line_stats.features.ravel()
                )
            }

    size = F.size("features")
    step = n_features * _EXCERPT_LINES
    return (
        annotate(
            sampled_docs, F.col("text"), "features array<double>", extract_features
        )
        .withColumn(
            "first",
            F.explode(F.when(size > 0, F.sequence(F.lit(1), size, F.lit(step)))),
        )
        .select(
            F.slice("features", "first", step).alias("features"),
            "good",
            F.xxhash64("first", "id").alias("draw"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labeller: LinearChainCRF = CRF_PRIOR,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add full-text counts, line labels and the filter result to each row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words in a trigram that occurs at least twice).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``content_lines``: for each non-blank line, whether Viterbi decoding labels it as content.
    - ``content_share``: the fraction of words that are in content lines.
    - ``kept``: the base rules pass and the content share meets its threshold.

    Null or blank texts get zero counts and no lines, and are not kept. Rows are evaluated
    independently.
    """

    def compute_metrics(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            counts, features, words_per_line, offsets = measure(texts[chunk])
            n_words = counts["n_words"]
            is_content = viterbi(labeller, features, offsets)
            content_share = sum_per_text(
                words_per_line * is_content, offsets
            ) / np.maximum(n_words, 1)
            base_failed = n_words < rules.min_words
            base_failed |= (
                100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
            )
            yield counts | {
                "base_failed": base_failed,
                "kept": ~base_failed
                & (content_share >= rules.min_content_share)
                & (n_words > 0),
                "content_share": content_share,
                "content_lines": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), is_content
                ),
            }

    metrics_schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
        "content_lines array<boolean>"
    )
    return annotate(docs, clean_text_column(text_col), metrics_schema, compute_metrics)
