"""Language identification with a small convolutional network over UTF-8 bytes.

Texts are split into fixed-length windows. The network embeds each window's bytes, applies filters
of several widths, max-pools the activations and maps them to language probabilities. It is trained
in NumPy on a bounded sample of windows, and inference runs over every window on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pathcredit.llm import arrays, corpus

UNDETERMINED = "und"
WINDOW = 128
FILTER_WIDTHS = (1, 2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_STRIDE = WINDOW - _MAX_FILTER_WIDTH + 1
_PADDING = b"\xff"  # never occurs in valid UTF-8
_BATCH_WINDOWS = 64
_LETTER = r"\p{L}"


class Network(NamedTuple):
    """Network weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, activations = self._convolve(windows)
        return self._classify(activations.max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Return the gradient of the mean cross-entropy loss.

        Max pooling backpropagates only to each filter's argmax position.
        """
        patches, activations = self._convolve(windows)
        features, error = self._classify(activations.max(axis=0))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        d_pooled = (error @ self.output.T) * (features > 0)

        argmax = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        d_filters = (
            np.einsum("wfp,wf->pf", patches[argmax, rows], d_pooled) * _filter_mask()
        )
        byte_ids = windows[
            rows[:, :, None], argmax[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        d_embedding = np.stack(
            [np.bincount(byte_ids, grad, 256) for grad in d_patches.T], axis=1
        )
        return Network(
            d_embedding, d_filters, d_pooled.sum(0), features.T @ error, error.sum(0)
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return embedded patches and filter activations, both indexed by position and window."""
        byte_ids = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(byte_ids, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING
        )
        shape = (_STRIDE, len(windows), -1)
        return patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. An empty model labels every text ``und``."""

    languages: tuple[str, ...]
    network: Network | None

    def identify(self, text_column: str = "text") -> Column:
        """Return a struct column with the predicted ``lang`` and ``score`` of each full text.

        The score is the language's probability averaged over all windows, weighted by byte count.
        Ties go to the first language in sorted order. A text that is null or has no letters gets
        ``und`` with score 0. Only the text is read, so duplicate texts get the same prediction.
        """
        text = corpus.text_or_empty(text_column)

        @arrow_udf("lang string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = arrays.split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", 1 << 20
            )
            return pa.concat_arrays(
                [self._predict(arrays.to_utf8_bytes(chunk["text"])) for chunk in chunks]
            )

        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return predict(when(text.rlike(_LETTER), text).otherwise(""))

    def _predict(self, texts: Sequence[bytes]) -> pa.Array:
        lengths = np.array([len(text) for text in texts])
        text_indices = np.repeat(np.arange(len(texts)), -(-lengths // _STRIDE))
        windows = _as_windows(
            [
                text[i : i + WINDOW]
                for text in texts
                for i in range(0, len(text), _STRIDE)
            ]
        )
        weights = (windows[:, :_STRIDE] != _PADDING[0]).sum(axis=1) / lengths[
            text_indices
        ]
        scores = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            weighted_probs = (
                self.network.probabilities(windows[batch]) * weights[batch, None]
            )
            np.add.at(scores, text_indices[batch], weighted_probs)
        predictions = np.where(lengths > 0, scores.argmax(axis=1), len(self.languages))
        langs = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [langs, scores.max(axis=1).clip(0, 1)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, sample_windows: int = 32_768, steps: int = 800, seed: int = 0
) -> LanguageModel:
    """Train the network on ``text`` and ``lang``, skipping rows with no label or no letters.

    At most ``sample_windows`` windows of ``WINDOW`` bytes are collected, roughly balanced across
    languages. Sampling is based on text hashes, so it is independent of ids and partitioning, and
    duplicate texts count once.
    """
    sample = _sample_windows(docs, sample_windows, seed)
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows = _as_windows([bytes(row.window) for row in sample])
    network = _train(windows, labels, steps, np.random.default_rng(seed))
    return LanguageModel(tuple(languages.tolist()), network)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Filter ``docs`` to rows in ``languages`` (default: any known language), keeping all columns.

    The default ``min_score`` keeps a text that is split evenly between two languages. A model with
    no training data drops only the texts that have no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    allowed_langs = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    prediction = model.identify()
    return docs.filter(
        prediction.lang.isin(allowed_langs) & (prediction.score >= min_score)
    )


def _sample_windows(docs: DataFrame, limit: int, seed: int) -> list:
    labelled = docs.select(
        col("lang").cast("string"), corpus.text_or_empty("text").alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang",
        col("text").cast("binary").alias("bytes"),
        xxhash64("text", lit(seed)).alias("hash"),
    )
    lang_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("hash").alias("texts")
    )
    lang_counts = lang_counts.orderBy(desc("texts"), "lang").take(limit)
    if not lang_counts:
        return []
    rate_rows = [
        (lang, limit / len(lang_counts) / n_texts) for lang, n_texts in lang_counts
    ]
    rates = docs.sparkSession.createDataFrame(
        pa.table(list(zip(*rate_rows)), ["lang", "rate"])
    )
    n_draws = "least(floor(rate + pmod(hash, 1000000007) / 1000000007), ceil(length(bytes) / 32))"
    start = (
        f"1 + pmod(xxhash64(hash, draw), greatest(length(bytes) - {WINDOW // 2}, 1))"
    )
    return (
        labelled.join(broadcast(rates), "lang")
        .selectExpr(
            "*", f"posexplode(array_repeat(0, int({n_draws}))) AS (draw, unused)"
        )
        .selectExpr("lang", f"substring(bytes, int({start}), {WINDOW}) AS window")
        .distinct()
        .orderBy(xxhash64("window", "lang"))
        .take(limit)
    )


def _as_windows(chunks: Sequence[bytes]) -> np.ndarray:
    padded = b"".join(chunk.ljust(WINDOW, _PADDING) for chunk in chunks)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


def _filter_mask() -> np.ndarray:
    taps = np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING)
    return taps[:, None] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)


def _train(
    windows: np.ndarray, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> Network:
    """Train with Adam and learning rate decay, truncating some windows to mimic text endings."""
    mask = _filter_mask()
    n_languages = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (256, _EMBEDDING)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.05, (mask.shape[1], n_languages)),
        np.zeros(n_languages),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        cutoffs = rng.integers(8, 3 * WINDOW, (_BATCH_WINDOWS, 1))
        batch = np.where(
            np.arange(WINDOW) < cutoffs, windows[batch_indices], _PADDING[0]
        )
        step_size = (
            0.02
            * (1 - step / (steps + 1))
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradient(batch, labels[batch_indices])
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
