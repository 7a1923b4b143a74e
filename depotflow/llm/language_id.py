"""Language identification with a small byte-level convolutional network.

The network embeds the bytes of a fixed-length window, then applies filters of several widths, max
pooling and a softmax over languages. It is trained in NumPy on a bounded sample and broadcast.
Tasks split each text into windows that cover all of it, classify them in batches, and take the
length-weighted mean of the probabilities.
"""

from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.sampling import labelled_sample
from depotflow.llm.words import to_utf8_buffer
from depotflow.sources import files

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 20_000
TRAINING_BYTES = 16 << 20

_WINDOWS_IN_CACHE = 16


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 4, 5)
    filters_per_width: int = 16
    steps: int = 500
    batch_windows: int = 96
    learning_rate: float = 0.02


class Weights(NamedTuple):
    """Network parameters. Narrow filters are zero-padded so one matmul applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract the embedded bytes under the widest filter at each window position (im2col)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)
        return np.ascontiguousarray(patches[:, :: self.embedding.shape[1]])

    def responses(self, patches: np.ndarray) -> np.ndarray:
        """Apply the filters and return feature maps indexed by (window, position, filter)."""
        flat = patches.reshape(-1, len(self.filters)) @ self.filters
        return flat.reshape(*patches.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and language probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> "Weights":
        """Backpropagate the mean cross-entropy. Gradients flow only through pooled positions."""
        patches = self.patches(windows)
        rows = np.arange(len(windows))[:, None]
        feature_maps = self.responses(patches)
        argmax = feature_maps.argmax(axis=1)
        hidden, grad_logits = self.classify(
            feature_maps[rows, argmax, np.arange(argmax.shape[1])]
        )
        grad_logits[rows[:, 0], targets] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        taps = self.filters.T.reshape(argmax.shape[1], -1, self.embedding.shape[1])
        byte_ids = windows[
            rows[..., None], argmax[..., None] + np.arange(taps.shape[1])
        ].ravel()
        grad_embedded = (grad_pooled[..., None, None] * taps).reshape(len(byte_ids), -1)
        return Weights(
            np.column_stack(
                [np.bincount(byte_ids, column, 256) for column in grad_embedded.T]
            ),
            np.einsum("wfp,wf->pf", patches[rows, argmax], grad_pooled),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


class _Windows:
    """Fixed-length byte windows over a batch of texts, ASCII-lowercased and padded with spaces."""

    def __init__(self, texts: pa.Array, architecture: Architecture):
        data, self.bounds = to_utf8_buffer(texts)
        # Each window overlaps the next so that the widest filter fits at its last position.
        self.span = architecture.window_bytes + max(architecture.filter_widths) - 1
        padded = np.frombuffer(data.lower() + b" " * self.span, np.uint8)
        self._all = sliding_window_view(padded, self.span)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        windows = self._all[starts]
        short_indices = np.flatnonzero(stops - starts < self.span)
        padding_mask = np.arange(self.span) >= (stops - starts)[short_indices, None]
        windows[short_indices] = np.where(
            padding_mask, ord(" "), windows[short_indices]
        )
        return windows


@dataclass(frozen=True)
class LanguageNetwork:
    """A trained network and its language labels."""

    languages: tuple[str, ...]
    architecture: Architecture
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: list[str], architecture: Architecture, seed: int
    ) -> "LanguageNetwork":
        """Train with Adam on random windows, truncating some to simulate short texts."""
        rng = np.random.default_rng(seed)
        languages, targets = np.unique(labels, return_inverse=True)
        weights, filter_mask = _initial_weights(architecture, len(languages), rng)
        source = _Windows(texts, architecture)
        batch_size = architecture.batch_windows
        exp_avg, exp_avg_sq = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )

        for step in range(1, architecture.steps + 1 if len(languages) > 1 else 0):
            text_ids = rng.integers(len(texts), size=batch_size)
            begin = source.bounds[text_ids]
            end = source.bounds[text_ids + 1]
            length = np.minimum(
                rng.integers(8, 2 * source.span, batch_size), source.span
            )
            starts = rng.integers(begin, np.maximum(end - length, begin) + 1)
            windows = source.between(starts, np.minimum(starts + length, end))

            gradients = weights.gradients(windows, targets[text_ids])
            gradients.filters[~filter_mask] = 0
            step_size = architecture.learning_rate * (
                1 - (step - 1) / architecture.steps
            )
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, gradient, moment1, moment2 in zip(
                weights, gradients, exp_avg, exp_avg_sq
            ):
                moment1 += 0.1 * (gradient - moment1)
                moment2 += 0.01 * (gradient**2 - moment2)
                param -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
        return cls(tuple(languages.tolist()), architecture, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageNetwork":
        """Load a network written by ``save``."""
        payload = files.read_json(spark, path)
        config = payload["architecture"]
        return cls(
            tuple(payload["languages"]),
            Architecture(**config | {"filter_widths": tuple(config["filter_widths"])}),
            Weights(
                *(
                    np.array(payload["weights"][name], np.float32)
                    for name in Weights._fields
                )
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network to a new JSON file, for use on corpora without ``lang`` labels."""
        if files.exists(spark, path):
            raise FileExistsError(path)
        params = {
            name: param.tolist() for name, param in self.weights._asdict().items()
        }
        files.write_json(spark, path, asdict(self) | {"weights": params})

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a length-weighted mean over its windows."""
        source = _Windows(texts, self.architecture)
        window_size = self.architecture.window_bytes
        lengths = np.diff(source.bounds)
        counts = -(-lengths // window_size)
        text_ids = arrays.parent_indices(counts)
        starts = source.bounds[text_ids] + arrays.concat_ranges(0, counts) * window_size
        stops = source.bounds[text_ids + 1]
        windows = source.between(starts, stops)

        pooled = np.empty((len(windows), len(self.weights.filter_bias)), np.float32)
        for offset in range(0, len(windows), _WINDOWS_IN_CACHE):
            batch = slice(offset, offset + _WINDOWS_IN_CACHE)
            pooled[batch] = self.weights.responses(
                self.weights.patches(windows[batch])
            ).max(axis=1)
        share = np.minimum(stops - starts, window_size) / lengths[text_ids]
        return arrays.reduce_rows(
            np.add, self.weights.classify(pooled)[1] * share[:, None], counts
        )


def train_language_network(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    max_documents: int = TRAINING_DOCUMENTS,
    max_bytes: int = TRAINING_BYTES,
    seed: int = 0,
) -> LanguageNetwork:
    """Train on a sample of texts with a ``lang``, capped at ``max_documents`` and ``max_bytes``.

    Rows without an id or text are skipped, rows are deduplicated by id, and other columns are
    ignored. An empty input produces a network that predicts ``und`` for every text.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, max_documents, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    return LanguageNetwork.fit(texts, sample["label"].to_pylist(), architecture, seed)


def identify_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``lang_score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    network had no training data. Ties go to the language that sorts first. All rows are preserved,
    and each prediction depends only on that row's text.
    """
    network_bc = docs.sparkSession.sparkContext.broadcast(network)

    def predict_batch(texts: pa.Array) -> list:
        if not network_bc.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        probabilities = network_bc.value.probabilities(texts)
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        labels = pa.array(network_bc.value.languages).take(probabilities.argmax(axis=1))
        scores = np.minimum(probabilities.max(axis=1), 1.0)
        return [
            pc.if_else(has_letter, labels, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]

    return batches.annotate(docs, predict_batch, "lang_pred string, lang_score double")


def _initial_weights(
    architecture: Architecture, num_languages: int, rng: np.random.Generator
) -> tuple[Weights, np.ndarray]:
    """Return random weights and a mask of the ``filters`` entries within each filter's width."""
    embedding_size = architecture.embedding_size
    fan_in = embedding_size * np.repeat(
        architecture.filter_widths, architecture.filters_per_width
    )
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    params = (
        rng.normal(size=(256, embedding_size)),
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), num_languages)) / len(fan_in),
        np.zeros(num_languages),
    )
    return Weights(*(param.astype(np.float32) for param in params)), filter_mask
