"""Tests for the language identification network: gradients, predictions and persistence."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotflow.llm import language_id, queries
from depotflow.llm.language_id import (
    Architecture,
    LanguageNetwork,
    Weights,
    identify_language,
)
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, make_df, index_by_key

# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "kan": ["kan", "tol", "mis"],
    "nak": ["nak", "lot", "sim"],
    "東": ["東京", "大阪"],
}


def generate_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [(256, 2), (6, 4), (4,), (4, 3), (3,)]
    weights = Weights(*(rng.normal(0, 0.5, shape) for shape in shapes))
    windows = rng.integers(256, size=(5, 12))
    targets = rng.integers(3, size=5)

    def loss(weights):
        _, probabilities = weights.classify(
            weights.responses(weights.patches(windows)).max(axis=1)
        )
        return -np.log(probabilities[np.arange(5), targets]).mean()

    for name, gradient in weights.gradients(windows, targets)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        assert loss(perturbed) - loss(weights) == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters():
    rng = Random(2)
    rows = [
        (n, generate_language_text(rng, lang, 30), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    train_df = make_df(
        "doc_id bigint, text string, lang string", [*rows, (99, "abc", None)]
    )
    network = language_id.train_language_network(train_df, Architecture(steps=100))
    expected = {
        **{
            generate_language_text(rng, lang, num_words): lang
            for lang in SYLLABLES
            for num_words in (2, 18, 500)
        },
        f"{generate_language_text(rng, 'kan', 2000)} {generate_language_text(rng, 'nak', 6000)}": "nak",
        **dict.fromkeys([None, "", "12 + 3 🙂"], "und"),
    }
    predictions = index_by_key(
        identify_language(make_documents_df(expected), network), "text"
    )
    assert {text: row.lang_pred for text, row in predictions.items()} == expected
    mixed_row = max(predictions.values(), key=lambda row: len(row.text or ""))
    assert (
        mixed_row.lang_score == pytest.approx(0.75, abs=0.03)
        and predictions[None].lang_score == 0
    )


def reference_predict_language(network, text):
    """Return (language, score) from a naive forward pass over each window, filter and position."""
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0
    data = text.encode().lower()
    arch = network.architecture
    weights = network.weights
    probabilities = 0
    embedded = weights.embedding[list(data + b" " * 2 * arch.window_bytes)]
    for start in range(0, len(data), arch.window_bytes):
        pooled = []
        for filter_index, width in enumerate(
            np.repeat(arch.filter_widths, arch.filters_per_width)
        ):
            kernel = weights.filters[: width * arch.embedding_size, filter_index]
            positions = range(start, start + arch.window_bytes)
            pooled.append(
                max(embedded[pos : pos + width].ravel() @ kernel for pos in positions)
            )
        hidden = np.maximum(pooled + weights.filter_bias, 0)
        exp_logits = np.exp(hidden @ weights.output + weights.output_bias)
        probabilities += (
            exp_logits
            / exp_logits.sum()
            * len(data[start : start + arch.window_bytes])
            / len(data)
        )
    return network.languages[probabilities.argmax()], float(probabilities.max())


def test_predictions_match_reference_forward_pass_including_edge_cases():
    rng = Random(4)
    small_arch = Architecture(window_bytes=16, filters_per_width=2, steps=30)
    texts = [generate_language_text(rng, lang, 12) for lang in SYLLABLES]
    network = LanguageNetwork.fit(pa.array(texts), list(SYLLABLES), small_arch, seed=0)
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "No Id")]
    docs = make_df(DOCUMENTS_SCHEMA, rows).withColumns(
        {"lang_pred": F.lit(1), "_work0": F.lit("own")}
    )
    predictions = identify_language(docs, network).collect()
    assert_same_rows([(row.doc_id, row.text) for row in predictions], rows)
    for row in predictions:
        language, score = reference_predict_language(network, row.text)
        assert (row.lang_pred, row.lang_score) == (
            language,
            pytest.approx(score, rel=1e-4),
        )


def test_ties_are_broken_alphabetically():
    network = LanguageNetwork.fit(
        pa.array(["b", "a"]), ["zu", "af"], Architecture(steps=0), seed=0
    )
    network.weights.output[:] = 0
    assert identify_language(make_documents_df(["b"]), network).first()[2:] == (
        "af",
        0.5,
    )


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    corrupted_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang)")
    docs = queries.read_table(spark, sample_dir, "documents")
    docs = docs.withColumns({"lang": corrupted_label, "source": corrupted_label})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    reports = (
        queries.document_languages(spark, input_dir)
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert_same_rows(*(report.collect() for report in reports))


def test_save_load_round_trip_preserves_probabilities(spark, tmp_path):
    texts = pa.array(
        [generate_language_text(Random(3), lang, 30) for lang in SYLLABLES]
    )
    network = LanguageNetwork.fit(texts, list(SYLLABLES), Architecture(steps=5), seed=0)
    path = str(tmp_path / "network.json")
    network.save(spark, path)
    loaded = LanguageNetwork.load(spark, path)
    assert (loaded.languages, loaded.architecture) == (
        network.languages,
        network.architecture,
    )
    assert np.array_equal(loaded.probabilities(texts), network.probabilities(texts))
    with pytest.raises(FileExistsError):
        network.save(spark, path)


def test_held_out_accuracy(spark, sample_dir):
    report = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = report.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)
