"""Language identification with a small byte-level convolutional network.

Each window of bytes is embedded and convolved with filters of several widths. The filter outputs
are max-pooled over the window and fed to a softmax over the languages. A text is split into
consecutive windows, and their probabilities are averaged, weighted by byte count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from loadlens.llm.batches import RaggedArray, enumerate_runs, split_text_batches
from loadlens.llm.expressions import bind_once
from loadlens.llm.shingles import ascii_lowercase

UNDETERMINED = "und"
WINDOW_SIZE = 128
FILTER_WIDTHS = (2, 3, 5)
MAX_LANGUAGES = 2000

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_TRAINING_BATCH, _SCORING_BATCH = 96, 16


@dataclass(frozen=True)
class LanguageModel:
    """Network weights. Narrower filters are padded to the maximum width with trailing zero rows."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patch_view = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patch_view.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_SIZE, len(windows), -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ReLU activations and language probabilities."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = activations @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    most_windows: int = 40_000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows that lack either.

    Training uses at most ``most_windows`` windows, sampled from the full length of all texts and
    roughly balanced across languages. The same rows always produce the same model. If no row is
    usable, the model has no languages. Increase ``filters_per_width`` for many languages.
    """
    texts, labels = _sample_windows(labelled_docs, most_windows)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(0)
    model = _init_model(tuple(languages), filters_per_width, rng)
    if len(languages) > 1:
        _fit(model, _split_into_windows(texts)[0], targets, steps, rng)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each ``text`` as ``lang_pred`` and its probability as ``score``.

    Existing columns with those names are replaced; all others are preserved. A text that is null or
    has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties are
    broken alphabetically. Each row is scored independently, regardless of length or duplicates.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages and len(texts):
            batches = split_text_batches([pa.record_batch({"text": texts})])
            probabilities[:, 1:] = np.concatenate(
                [_predict_probabilities(model, batch["text"]) for batch in batches]
            )
        probabilities[
            ~np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        ] = 0
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = pa.array(np.minimum(probabilities.max(axis=1), 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _sample_windows(
    labelled_docs: DataFrame, most_windows: int
) -> tuple[RaggedArray, list[str]]:
    text_bytes = col("text").cast("binary")
    valid_docs = labelled_docs.filter(isnotnull("lang") & (length(text_bytes) > 0))
    windows_per_language = valid_docs.groupBy("lang").agg(
        F.sum(ceil(length(text_bytes) / WINDOW_SIZE))
    )
    window_counts = dict(windows_per_language.limit(MAX_LANGUAGES + 1).collect())
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not window_counts:
        return RaggedArray.from_binary(pa.array([], pa.binary())), []
    sampling_rates = [
        most_windows / len(window_counts) / count for count in window_counts.values()
    ]
    sampling_rate = map_from_arrays(lit(list(window_counts)), lit(sampling_rates))[
        col("lang")
    ]

    def sample_from_text(text: Column) -> Column:
        def is_sampled(start: Column) -> Column:
            return (
                pmod(xxhash64(text["seed"], start), lit(2**52)) < text["rate"] * 2**52
            )

        starts = F.filter(
            sequence(lit(1), length(text["data"]), lit(WINDOW_SIZE)), is_sampled
        )
        return transform(
            starts, lambda start: substring(text["data"], start, WINDOW_SIZE)
        )

    text = struct(
        text_bytes.alias("data"),
        xxhash64(text_bytes).alias("seed"),
        sampling_rate.alias("rate"),
    )
    windows = valid_docs.select(
        "lang", explode(bind_once(text, sample_from_text)).alias("window")
    ).distinct()
    sample = windows.orderBy(xxhash64("window", "lang")).limit(most_windows).collect()
    texts = pa.array([row["window"] for row in sample], pa.binary())
    return RaggedArray.from_binary(texts), [row["lang"] for row in sample]


def _split_into_windows(
    texts: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into windows, returning each window's token IDs, text index and size.

    Each window overlaps the first bytes of the next, so no byte n-gram is lost at a boundary.
    """
    text_indices, window_indices = enumerate_runs(-(-texts.lengths // WINDOW_SIZE))
    remaining_bytes = texts.lengths[text_indices] - window_indices * WINDOW_SIZE
    span = WINDOW_SIZE + _MAX_FILTER_WIDTH - 1
    padded = np.concatenate([ascii_lowercase(texts.values), np.zeros(span, np.uint8)])
    token_ids = sliding_window_view(padded, span)[
        texts.starts[text_indices] + window_indices * WINDOW_SIZE
    ]
    token_ids = token_ids.astype(np.int16)
    token_ids[np.arange(span) >= remaining_bytes[:, None]] = _PADDING_ID
    return token_ids, text_indices, np.minimum(remaining_bytes, WINDOW_SIZE)


def _predict_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    texts = RaggedArray.from_binary(texts)
    windows, text_indices, sizes = _split_into_windows(texts)
    pooled = np.empty((len(windows), len(model.filter_bias)), np.float32)
    for start in range(0, len(windows), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        pooled[batch] = model.convolve(windows[batch])[1].max(axis=0)
    weighted_sums = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        weighted_sums,
        text_indices,
        model.classify(pooled.astype(np.float64))[1] * sizes[:, None],
    )
    return weighted_sums / np.maximum(texts.lengths, 1)[:, None]


def _init_model(
    languages: tuple[str, ...], filters_per_width: int, rng: np.random.Generator
) -> LanguageModel:
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )

    def init_weights(*shape: int) -> np.ndarray:
        return 0.2 * rng.standard_normal(shape, np.float32)

    return LanguageModel(
        languages,
        embedding=init_weights(_PADDING_ID + 1, _EMBEDDING_SIZE),
        filters=init_weights(*filter_mask.shape) * filter_mask,
        filter_bias=np.zeros(len(widths), np.float32),
        output=init_weights(len(widths), len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )


def _fit(
    model: LanguageModel,
    windows: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place using Adam with linear learning rate decay.

    Half of the windows in each batch are truncated so that the model also learns short texts.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH)
        batch = windows[batch_indices]
        truncated = batch[::2]
        truncated_lengths = rng.integers(4, WINDOW_SIZE // 3, size=(len(truncated), 1))
        truncated[np.arange(batch.shape[1]) >= truncated_lengths] = _PADDING_ID

        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = compute_gradients(model, batch, targets[batch_indices])
        for weight, grad, first_moment, second_moment in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradient of the mean cross-entropy loss for each of the model's ``weights``."""
    patches, feature_maps = model.convolve(windows)
    activations, grad_logits = model.classify(feature_maps.max(axis=0))
    grad_logits[np.arange(len(windows)), targets] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ model.output.T * (activations > 0)

    # Max pooling propagates each filter's gradient only to the position of its maximum.
    max_positions = feature_maps.argmax(axis=0)
    window_indices = np.arange(len(windows))[:, None]
    widths = np.repeat(FILTER_WIDTHS, len(model.filter_bias) // len(FILTER_WIDTHS))
    grad_filters = np.einsum(
        "wfp,wf->pf", patches[max_positions, window_indices], grad_pooled
    )
    grad_filters *= np.arange(len(grad_filters))[:, None] < widths * _EMBEDDING_SIZE

    token_ids = windows[
        window_indices[:, :, None],
        max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
    ].ravel()
    grad_tokens = (grad_pooled[:, :, None] * model.filters.T).reshape(
        -1, _EMBEDDING_SIZE
    )
    grad_embedding = np.stack(
        [np.bincount(token_ids, grad, _PADDING_ID + 1) for grad in grad_tokens.T], 1
    )
    return (
        grad_embedding,
        grad_filters,
        grad_pooled.sum(0),
        activations.T @ grad_logits,
        grad_logits.sum(0),
    )
