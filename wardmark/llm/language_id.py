"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification",
2017. It is trained on a bounded sample with stochastic gradient descent, and applied in a single scan without a
shuffle. Probabilities are calibrated on held-out documents with a length-dependent temperature, so a single
threshold rejects low-confidence predictions for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardmark.llm.batches import chunks, get_bytes_and_offsets, mix_bits, split_words

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 4)
# Number of subwords sampled from the full text for each example. Each training step uses only a small excerpt
# of them, so the model also learns to classify short texts.
_SUBWORDS_PER_EXAMPLE = 1024
_EXCERPT_SIZES = (8, 16, 32, 64, 128, 256)
_EXAMPLE_SCHEMA = "lang string, draw long, subwords array<int>"
_BATCH_SIZE = 32
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses about ``documents_per_language`` labelled texts per language, and at most ``max_documents`` in
    total. Texts are sampled by hash, and each takes 4 kB of memory regardless of its length.
    """

    documents_per_language: int = 1000
    max_documents: int = 20_000
    buckets: int = 1 << 18
    dimensions: int = 16
    steps: int = 1500
    learning_rate: float = 1.0
    seed: int = 0


class LanguageModel(NamedTuple):
    """A linear classifier over subword embeddings.

    Logits are the mean of a text's n subword embeddings times ``weights``, scaled by sharpness * n / (n + caution).
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    caution: float = 0.0


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    The result does not depend on row order or partitioning. If there are no valid rows, the model has no
    languages.
    """
    valid_docs = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    sample_hash = shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1)
    sample = _sample_per_language(
        valid_docs.select("lang", sample_hash.alias("draw"), "text"), config
    )
    examples = sample.mapInArrow(
        partial(_build_examples, buckets=config.buckets), _EXAMPLE_SCHEMA
    )
    examples = (
        examples.orderBy("draw", "lang")
        .limit(config.max_documents)
        .toArrow()
        .sort_by("lang")
    )

    languages = sorted(set(examples["lang"].to_pylist()))
    labels = pc.index_in(examples["lang"], pa.array(languages, pa.string())).to_numpy()
    subwords = (
        pc.list_flatten(examples["subwords"])
        .to_numpy()
        .reshape(-1, _SUBWORDS_PER_EXAMPLE)
    )
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % _CALIBRATION_SHARE == 0
    model = _fit_model(languages, subwords[~is_holdout], labels[~is_holdout], config)
    return (
        _calibrate_model(model, subwords[is_holdout], labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    Predictions depend only on the full text, so duplicate rows get the same result and ids may be null. A
    prediction is rejected if its score is below ``min_score``, as happens for text in an unknown script. Ties go to
    the language that sorts first. Texts that are null or have no letters are labelled ``und`` with score 0 and
    rejected, as are all texts if the model has no languages.
    """
    predictions = docs.select("doc_id", _prediction_column(docs, model).alias("it"))
    return predictions.select(
        "doc_id", "it.lang_pred", "it.score", _is_rejected(min_score).alias("rejected")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Drop the rows of ``docs`` that ``identify_languages`` rejects."""
    predictions = docs.select(
        struct("*").alias("row"), _prediction_column(docs, model).alias("it")
    )
    return predictions.filter(~_is_rejected(min_score)).select("row.*")


def _sample_per_language(texts: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct texts whose ``draw`` is below a per-language threshold, which avoids sorting each language."""
    language_counts = (
        texts.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(config.max_documents + 1)
    )
    if len(language_counts) > config.max_documents:
        raise ValueError("There are more languages than documents to learn them from")
    quota = min(
        config.documents_per_language,
        config.max_documents / max(len(language_counts), 1),
    )
    fractions = map_from_arrays(
        lit([language for language, _ in language_counts]).cast("array<string>"),
        lit([quota / count for _, count in language_counts]).cast("array<double>"),
    )
    return texts.filter(
        col("draw") / float(1 << 63) <= fractions[col("lang")]
    ).dropDuplicates(["lang", "draw"])


def _is_rejected(min_score: float) -> Column:
    return (col("it.score") < min_score) | (col("it.score") == 0)


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every byte n-gram, with each word padded by a space on both sides."""
    lowercased = pc.utf8_lower(words).cast(pa.string())
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
    codes = data.astype(np.uint64) + np.uint64(256)
    bucket_ids = []
    word_ids = []
    for size in range(2, max(_SUBWORD_BYTES) + 1):
        codes = (codes[:-1] << np.uint64(8)) | data[size - 1 :]
        if size in _SUBWORD_BYTES:
            within_word = byte_to_word[: len(codes)] == byte_to_word[size - 1 :]
            bucket_ids.append(
                (mix_bits(codes[within_word]) >> np.uint64(32)) * np.uint64(buckets)
                >> np.uint64(32)
            )
            word_ids.append(byte_to_word[size - 1 :][within_word])
    return np.concatenate(bucket_ids).view(np.int64), np.concatenate(word_ids)


def _build_examples(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        samples = []
        for row_index, seed in enumerate(batch["draw"].to_pylist()):
            words = split_words(batch["text"].slice(row_index, 1))
            subwords, word_ids = _hash_subwords(words.distinct, buckets)
            occurrences = np.bincount(words.ids)[word_ids]
            samples.append(
                np.random.default_rng(seed).choice(
                    subwords, _SUBWORDS_PER_EXAMPLE, p=occurrences / occurrences.sum()
                )
            )
        subwords = pa.array(samples).cast(pa.list_(pa.int32()))
        yield pa.record_batch(
            {"lang": batch["lang"], "draw": batch["draw"], "subwords": subwords}
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_model(
    languages: list[str],
    subwords: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Fit with SGD. Embeddings start at zero and there is no bias term, so unseen subwords favour no language."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    for step in range(config.steps if languages else 0):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        size = _EXCERPT_SIZES[step % len(_EXCERPT_SIZES)]
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        start = rng.integers(_SUBWORDS_PER_EXAMPLE - size)
        excerpts = subwords[batch_indices, start : start + size]

        hidden = embeddings[excerpts].mean(axis=1)
        logit_grads = _softmax(hidden @ weights)
        logit_grads[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        flat_indices = excerpts[:, :, None] * config.dimensions + np.arange(
            config.dimensions
        )
        updates = np.repeat(
            logit_grads @ weights.T * (learning_rate / size), size, axis=0
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ logit_grads * (learning_rate / _BATCH_SIZE)
    return LanguageModel(languages, embeddings, weights)


def _calibrate_model(
    model: LanguageModel, subwords: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Grid search for the scaling parameters that minimize log loss on excerpts of all sizes.

    Targets are smoothed as in Platt scaling; otherwise a sample with no errors would lead to infinite confidence.
    """
    sizes = np.repeat([4, *_EXCERPT_SIZES, _SUBWORDS_PER_EXAMPLE], len(labels))[:, None]
    bucket_logits = model.embeddings @ model.weights
    logits = np.stack(
        [
            bucket_logits[subwords[i % len(labels), :size]].mean(axis=0)
            for i, size in enumerate(sizes[:, 0])
        ]
    )
    targets = np.eye(len(model.languages))[np.resize(labels, len(logits))] + 1 / len(
        labels
    )

    def log_loss(params: tuple[float, float]) -> float:
        scale, shrinkage = params
        return -(
            targets
            * np.log(_softmax(logits * scale * sizes / (sizes + shrinkage)) + 1e-300)
        ).sum()

    scale, shrinkage = min(
        product(2.0 ** np.arange(-2, 3.5, 0.5), [0, 2, 4, 8, 16, 32, 64]), key=log_loss
    )
    return model._replace(sharpness=float(scale), caution=float(shrinkage))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    # Safe to broadcast: the model size depends on its buckets and dimensions, not on the data volume.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _predict_batch(LanguageModel(*broadcast_model.value), batch["text"])
                for batch in batches
            ]
        )

    return when(col("text").rlike(_LETTER_PATTERN), predict("text")).otherwise(
        undetermined
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Predict each text's language. The model is linear, so logits are summed per distinct word and then per text."""
    words = split_words(texts)
    subwords, word_ids = _hash_subwords(words.distinct, len(model.embeddings))
    subword_counts = words.totals(np.bincount(word_ids, minlength=len(words.distinct)))
    word_logits = (
        np.bincount(
            word_ids, (model.embeddings @ weights)[subwords], len(words.distinct)
        )
        for weights in model.weights.T
    )
    logit_sums = np.column_stack([words.totals(logits) for logits in word_logits])
    probabilities = _softmax(
        logit_sums
        * model.sharpness
        / np.maximum(subword_counts + model.caution, 1)[:, None]
    )
    top_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [top_languages, pa.array(probabilities.max(axis=1))], ["lang_pred", "score"]
    )
