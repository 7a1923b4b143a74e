"""Test exact CRF inference and detection of synthetic insults in unseen text."""

from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotflow.llm import queries, toxicity
from depotflow.llm.crf import Crf, Tokens
from depotflow.llm.sampling import labelled_sample
from depotflow.llm.words import ALPHANUMERIC, TokenizedBatch
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    find_word_matches,
)
from tests.support import assert_same_rows, make_df, index_by_key

LABELS_SCHEMA = "doc_id bigint, toxic int"
# These insults are synthetic, as is the stem "zqorx" used to generate more below.
INSULTS = ["wuzzock", "jyxling", "vexwit"]


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6]])
def test_marginals_match_brute_force_enumeration(lengths):
    size = sum(lengths)
    scores = np.random.default_rng(size).normal(0, 3, size)
    bias = -1.0
    transition = 1.7
    bounds, expected = np.cumsum([0, *lengths]), []
    for start, stop in pairwise(bounds):
        tag_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        positive_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            tag_sequences @ (scores[start:stop] + bias) + transition * positive_pairs
        )
        expected += list(weights @ tag_sequences / weights.sum())
    tokens = Tokens(~np.isin(np.arange(size), bounds), np.arange(size), np.arange(size))
    assert Crf(np.append(scores, [bias, transition])).marginals(
        tokens
    ) == pytest.approx(expected)


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_scores():
    size = 1_000_000
    tokens = Tokens(np.arange(size) > 0, np.arange(size), np.arange(size) // 1000 % 2)
    marginals = Crf(np.array([-900.0, 900.0, 0.0, 5.0])).marginals(tokens)
    assert np.allclose(marginals, tokens.feature)


@pytest.fixture(scope="module")
def tagger():
    """Train a tagger on document-level labels, with many near-duplicates of one toxic text."""
    rng = Random(1)
    vocabulary = generate_random_text(rng, 400).split()

    def make_text(*extra_words):
        words = [*rng.choices(vocabulary, k=60), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    clean = [make_text() for _ in range(300)]
    toxic = [make_text(rng.choice(INSULTS)) for _ in range(45)]
    toxic += [make_text("zqorx" + generate_random_text(rng, 1)) for _ in range(20)]
    toxic += [f"{toxic[0]} bystander {n}" for n in range(50)]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean) + len(toxic))]
    return toxicity.train_tagger(
        make_documents_df(clean + toxic), make_df(LABELS_SCHEMA, [*labels, (0, None)])
    )


def test_spans_cover_insults_including_unseen_variants(tagger):
    long_text = generate_random_text(Random(2), 30_000)
    texts = [
        "Öh, du WUZZOCK!",
        "a zqorxish remark",
        "a bystander",
        long_text,
        f"{long_text} vexwit",
    ]
    rows = index_by_key(
        toxicity.tag_toxicity(make_documents_df(texts + EDGE_CASE_TEXTS), tagger),
        "doc_id",
    )
    spans_by_doc = {
        n: [row.text[start:end] for start, end in row.toxic_spans]
        for n, row in rows.items()
    }
    assert {n: spans for n, spans in spans_by_doc.items() if spans} == {
        0: ["WUZZOCK"],
        1: ["zqorxish"],
        4: ["vexwit"],
    }
    assert {n for n, row in rows.items() if row.toxicity >= 0.5} == {0, 1, 4}
    assert [row.toxicity for row in rows.values() if not row.text] == [0, 0]
    assert {
        row.doc_id
        for row in toxicity.drop_toxic(make_documents_df(texts), tagger).collect()
    } == {2, 3}


def test_scores_and_spans_match_brute_force_per_document(tagger):
    texts = [
        "Öh, Wuzzock vexwit! so jyxling",
        "vexwit",
        "a zqorxy, b",
        "ok",
        "wuzzocks ä wuzz",
    ]
    *weights, bias, transition = tagger.field.parameters
    weight_by_feature = dict(zip(tagger.features.hashes, weights))
    for row in toxicity.tag_toxicity(
        make_documents_df(texts).coalesce(1), tagger
    ).collect():
        features = zip(
            *toxicity._extract_features(
                TokenizedBatch(pa.array([row.text]), ALPHANUMERIC)
            )
        )
        scores = [
            bias + sum(weight_by_feature.get(h, 0) for h in hashes)
            for hashes in features
        ]
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        potentials = np.exp(
            tag_sequences @ scores
            + transition * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(1)
        )
        marginals = potentials @ tag_sequences / potentials.sum()
        runs = groupby(
            zip(find_word_matches(row.text), marginals >= 0.5), lambda pair: pair[1]
        )
        toxic_runs = ([match for match, _ in run] for is_toxic, run in runs if is_toxic)
        assert row.toxic_spans == [
            (run[0].start(), run[-1].end()) for run in toxic_runs
        ]
        assert (row.toxicity, row.toxic_words) == pytest.approx(
            (marginals.max(), marginals.sum())
        )


def test_training_maximises_full_sequence_likelihood():
    rng, batches = np.random.default_rng(1), []
    for size in (40, 1, 300):
        tags = np.repeat(rng.random(size) < 0.2, 3)[:size]
        feature = (rng.integers(3, size=size) + tags) % 4
        batches.append((Tokens(np.arange(size) > 0, np.arange(size), feature), tags))

    def log_likelihood(parameters):
        total, (bias, transition) = -0.1 * np.sum(parameters**2) / 2, parameters[-2:]
        for tokens, tags in batches:
            scores = parameters[tokens.feature] + bias
            log_alpha0 = 0
            log_alpha1 = -np.inf
            for score in scores:
                log_alpha0, log_alpha1 = np.logaddexp(
                    log_alpha0, log_alpha1
                ), score + np.logaddexp(log_alpha0, log_alpha1 + transition)
            total += scores @ tags + transition * np.sum(tags[1:] & tags[:-1])
            total -= np.logaddexp(log_alpha0, log_alpha1)
        return total

    fitted_params = Crf.fit(batches, 4, l2=0.1).parameters
    for step in np.vstack([np.eye(6), -np.eye(6)]) / 4:
        assert log_likelihood(fitted_params + step) < log_likelihood(fitted_params)


def test_drop_toxic_handles_edge_case_rows_and_column_name_collisions(tagger):
    clean = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (None, None)]
    toxic = [(4, "a wuzzock"), (4, "a wuzzock"), (None, "vexwit")]
    colliding_cols = {
        name: F.lit("own") for name in ("toxicity", "toxic_spans", "row", "_work0")
    }
    filtered_df = toxicity.drop_toxic(
        make_df(DOCUMENTS_SCHEMA, clean + toxic).withColumns(colliding_cols), tagger
    )
    assert_same_rows(
        filtered_df.collect(),
        make_df(DOCUMENTS_SCHEMA, clean).withColumns(colliding_cols).collect(),
    )
    assert toxicity.drop_toxic(make_documents_df([]), tagger).collect() == []


def test_save_and_load_preserves_marginals(spark, tagger, tmp_path):
    path = str(tmp_path / "tagger.json")
    words = TokenizedBatch(pa.array(["you wuzzock"]), ALPHANUMERIC)
    tagger.save(spark, path)
    marginals = toxicity.ToxicityTagger.load(spark, path).marginals(words)
    assert np.array_equal(marginals, tagger.marginals(words)) and marginals[1] > 0.5
    with pytest.raises(FileExistsError):
        tagger.save(spark, path)


def test_learns_toxic_phrase_of_benign_words_from_span_labels():
    phrases = ["wet blanket", "wet day", "warm blanket", "dry day"] * 30
    texts = [f"{n:04d} {phrase} {n}" for n, phrase in enumerate(phrases)]
    span = {"start": 5, "end": 16}
    labelled = pa.table({"text": texts, "spans": [[span], [], [], []] * 30})
    words = TokenizedBatch(pa.array(["such wet blanket", "a wet day"]), ALPHANUMERIC)
    marginals = toxicity.ToxicityTagger.fit(labelled).marginals(words)
    assert words.spans(marginals >= 0.5).to_pylist() == [[span], []]


def test_sample_is_bounded_balanced_and_independent_of_partitioning():
    docs = make_documents_df(["x" * 100] * 500)
    labels = make_df("doc_id bigint, label boolean", [(n, n < 50) for n in range(500)])
    sample = labelled_sample(docs, labels, max_documents=70, max_bytes=6000, seed=0)
    assert sample.num_rows == 60 and 20 <= sum(sample["label"].to_pylist()) <= 40
    assert sample == labelled_sample(docs.repartition(7), labels, 60, 10**6, seed=0)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    scores = queries.toxicity_scores(spark, data_dir).toPandas().sort_values("doc_id")
    held_out = scores[scores.held_out].merge(labels.toPandas())
    true_positives = (held_out.toxic * held_out.predicted).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.85
        and true_positives / held_out.predicted.sum() > 0.85
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flip_labels_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flip_labels_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    retrained_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert np.allclose(retrained_scores.score, scores.score)
