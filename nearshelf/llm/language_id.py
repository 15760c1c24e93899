"""Language identification by sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.arrays import find_run_starts
from nearshelf.llm.texts import (
    annotate,
    limit_arrow_batch_size,
    clean_text_column,
    iter_text_chunks,
)
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.scratch import materialize_table

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_CHUNK_BYTES = 2**16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_MIN_LOSS_IMPROVEMENT = 0.002
_TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class LanguageParams:
    """Feature extraction, regularization and learning rate settings.

    Weights are fitted on at most ``sample_texts`` distinct labelled texts, balanced across
    languages. Document frequencies are computed over all labelled texts.
    """

    longest_ngram: int = 3
    hash_bits: int = 18
    sample_texts: int = 6_000
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        if (
            min(self.longest_ngram, self.sample_texts, self.hash_bits) < 1
            or self.hash_bits > 22
        ):
            raise ValueError(f"Sizes must be positive and hash_bits at most 22: {self}")


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` has one row per language, and ``columns`` maps each hashed n-gram to its column.
    N-grams whose weights were regularized to zero share the last column.
    """

    params: LanguageParams
    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float


class _Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


def fit_language_model(
    docs: DataFrame,
    params: LanguageParams = LanguageParams(),
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains a letter.

    If there are no such rows, the model has no languages. Only the text and label columns are
    read, and the result is independent of row order.
    """
    labelled = docs.select(
        clean_text_column(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    ).filter(F.col("label").isNotNull() & has_letter("text"))
    idf = _compute_idf(labelled, params)

    def extract_features(texts: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            offsets, features, values = _tf_idf(texts[chunk], idf, params)
            yield {
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values),
            }

    sample = _sample_balanced(labelled, params.sample_texts)
    sample = annotate(
        sample,
        F.col("text"),
        "features array<int>, values array<float>",
        extract_features,
    )
    languages, examples = _collect_examples(sample.drop("text").toArrow())

    is_used = np.zeros(len(idf), bool)
    for example in examples:
        is_used[example.features] = True
    compact_ids = np.cumsum(is_used, dtype=np.int32) - 1
    examples = [
        example._replace(features=compact_ids[example.features]) for example in examples
    ]
    training, calibration = _split_train_calibration(examples, len(languages))
    weights, temperature = _train(
        training, calibration, (is_used.sum(), len(languages)), params
    )

    is_active = weights.any(axis=1)
    columns = np.full(len(idf), is_active.sum(), np.int32)
    columns[np.flatnonzero(is_used)[is_active]] = np.arange(is_active.sum())
    pruned_weights = np.ascontiguousarray(
        np.pad(weights[is_active], [(0, 1), (0, 0)]).T, np.float32
    )
    return LanguageModel(params, languages, idf, columns, pruned_weights, temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its calibrated probability, ``score``.

    Each row is classified independently from its full text, without a shuffle. The result is
    'und' with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language name.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.columns, model.weights)
    )
    labels = pa.array([UNDETERMINED, *model.languages])
    params = model.params
    temperature = model.temperature

    def predict(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        idf, columns, weights = model_broadcast.value
        label_ids = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES) if len(weights) else ():
            offsets, features, values = _tf_idf(texts[chunk], idf, params)
            terms = weights.take(columns.take(features), axis=1) * values
            logits = np.add.reduceat(terms, offsets[:-1], axis=1).T.astype(np.float64)
            probs = _softmax(logits / temperature)
            label_ids[chunk], score[chunk] = probs.argmax(axis=1) + 1, probs.max(axis=1)
        contains_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        yield {
            "lang_pred": labels.take(label_ids * contains_letter),
            "score": score * contains_letter,
        }

    return annotate(
        docs, clean_text_column(text_col), "lang_pred string, score double", predict
    )


def has_letter(text_col: str = "text") -> Column:
    """Return whether the text contains a Unicode letter. Null text gives false."""
    return clean_text_column(text_col).rlike(_LETTER_PATTERN)


def _count_ngrams(texts: pa.Array, params: LanguageParams) -> tuple[np.ndarray, ...]:
    """Count the hashed n-grams in each text, returning CSR-style (offsets, features, counts)."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.maximum(code_points, ord(" "))
    bits = params.hash_bits
    text_prefixes = np.arange(len(padded), dtype=np.uint32) << bits
    prefixes = np.repeat(text_prefixes, [len(text) for text in padded])
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for shift in range(min(params.longest_ngram, len(code_points))):
        size = len(code_points) - shift
        hashes = (hashes[:size] + code_points[shift:]) * _HASH_FACTOR
        keys.append(
            (prefixes[:size] | hashes >> 32 - bits)[prefixes[:size] == prefixes[shift:]]
        )
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    distinct = keys[starts]
    offsets = np.append(np.searchsorted(distinct, text_prefixes), len(distinct)).astype(
        np.int32
    )
    return (
        offsets,
        (distinct & (1 << bits) - 1).astype(np.intp),
        np.diff(starts, append=len(keys)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray, params: LanguageParams
) -> tuple[np.ndarray, ...]:
    """Return L2-normalized sublinear TF-IDF vectors in the same layout as ``_count_ngrams``."""
    offsets, features, counts = _count_ngrams(texts, params)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return offsets, features, values / np.repeat(norms, np.diff(offsets))


def _compute_idf(labelled: DataFrame, params: LanguageParams) -> np.ndarray:
    """Compute the smoothed IDF of every hashed n-gram, pre-aggregating counts per partition."""
    n_features = 1 << params.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[n_features] += batch.num_rows
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                np.add.at(doc_freqs, _count_ngrams(batch["text"][chunk], params)[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    limit_arrow_batch_size(labelled.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(n_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[n_features]) / (1 + doc_freqs[:n_features]))
    ).astype(np.float32)


def _sample_balanced(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct labelled texts, roughly balanced across languages.

    A text's hash, scaled by its language's text count, approximates its rank in that language.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("label", "text"))
    distinct_hashes = materialize_table(hashed.select("label", "draw").distinct())
    approx_rank = F.shiftrightunsigned("draw", 11) / 2**53 * F.col("count")
    sampled_hashes = (
        lookup_join(
            distinct_hashes, distinct_hashes.groupBy("label").count(), ["label"]
        )
        .filter(approx_rank < sample_size)
        .orderBy(approx_rank, "draw")
        .limit(sample_size)
    )
    return hashed.join(
        F.broadcast(sampled_hashes.select("draw")), "draw", "semi"
    ).distinct()


def _collect_examples(sample: pa.Table) -> tuple[list[str], list[_Example]]:
    """Return the sorted languages and the examples in a deterministic pseudorandom order."""
    labels = sample["label"].to_pylist()
    label_to_id = {
        language: label_id for label_id, language in enumerate(sorted(set(labels)))
    }
    examples = [
        _Example(
            features.values.to_numpy(), values.values.to_numpy(), label_to_id[label]
        )
        for features, values, label in zip(sample["features"], sample["values"], labels)
    ]
    order = np.argsort(sample["draw"].to_numpy().byteswap())
    return list(label_to_id), [examples[row] for row in order]


def _split_train_calibration(
    examples: list[_Example], n_classes: int
) -> tuple[list[_Example], list[_Example]]:
    """Split examples into training and calibration sets, stratified by language.

    The first examples of each language always go to the training set.
    """
    training = []
    calibration = []
    class_counts = [0] * n_classes
    for example in examples:
        class_counts[example.label] += 1
        (
            training if class_counts[example.label] % _CALIBRATE_EVERY else calibration
        ).append(example)
    return training, calibration


def _train(
    training: Sequence[_Example],
    calibration: Sequence[_Example],
    shape: tuple[int, int],
    params: LanguageParams,
) -> tuple[np.ndarray, float]:
    """Fit the weights and their calibration temperature.

    A high learning rate overfits noisy labels, so training is repeated at a quarter of the rate
    until the calibrated loss stops improving by more than ``_MIN_LOSS_IMPROVEMENT``.
    """
    best_fit, best_loss = None, np.inf
    while True:
        weights = _fit_ftrl(training, shape, params)
        loss, temperature = _calibrate(calibration, weights)
        if loss >= best_loss - _MIN_LOSS_IMPROVEMENT:
            return best_fit
        best_fit, best_loss = (weights, temperature), loss
        params = replace(params, alpha=params.alpha / 4)


def _fit_ftrl(
    examples: Sequence[_Example], shape: tuple[int, int], params: LanguageParams
) -> np.ndarray:
    """Fit softmax weights using FTRL-Proximal with L1 and L2 penalties (McMahan et al., 2013)."""
    z, sum_sq = np.zeros(shape), np.zeros(shape)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -params.l1, params.l1)
        return -thresholded / ((params.beta + grad_norm) / params.alpha + params.l2)

    for _ in range(params.epochs):
        for features, values, label in examples:
            active_z = z.take(features, axis=0)
            active_sum_sq = sum_sq.take(features, axis=0)
            grad_norm = np.sqrt(active_sum_sq)
            weights = compute_weights(active_z, grad_norm)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            sum_sq[features] = active_sum_sq = active_sum_sq + gradient**2
            sigma = (np.sqrt(active_sum_sq) - grad_norm) / params.alpha
            z[features] = active_z + gradient - sigma * weights
    return compute_weights(z, np.sqrt(sum_sq))


def _calibrate(
    examples: Sequence[_Example], weights: np.ndarray
) -> tuple[float, float]:
    """Return the lowest mean log loss on held-out examples and the temperature that achieves it.

    Label smoothing adds one pseudo-error, since perfect accuracy would otherwise drive the
    temperature to zero.
    """
    if not examples:
        return 0.0, 1.0
    logits = np.array([values @ weights[features] for features, values, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(examples)), [example.label for example in examples]] += (
        1 - smoothing
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).mean()

    return min(
        (log_loss(temperature), temperature) for temperature in _TEMPERATURES.tolist()
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
