"""Tests for the persisted n-gram model against a reference Kneser-Ney implementation."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from depotflow.llm import (
    arrays,
    batches,
    hash_arrays,
    language_model,
    queries,
    shared_files,
)
from depotflow.llm.counting import PackedSumAggregator, RowSumAggregator
from depotflow.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, spaced_words
from tests.support import index_by_key, to_value_map

BEGIN, END = " begin", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            t = Counter(counts.values())
            self.discounts[length] = language_model.FALLBACK_DISCOUNTS
            if all(t[c] for c in (1, 2, 3, 4)):
                y = t[1] / (t[1] + 2 * t[2])
                estimates = (
                    1 - 2 * y * t[2] / t[1],
                    2 - 3 * y * t[3] / t[2],
                    3 - 4 * y * t[4] / t[3],
                )
                self.discounts[length] = (
                    estimates if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*[BEGIN] * (self.order - 1), *spaced_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discounts = (0, *self.discounts[len(ngram)])
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in followers.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            followers.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def generate_markov_texts(seed, count):
    """Generate texts from a first-order Markov chain over words."""
    rng, texts = Random(seed), []
    for _ in range(count):
        words = [0]
        for _ in range(rng.randrange(40)):
            words.append(
                (3 * words[-1] + int(rng.paretovariate(0.7)))
                % 900
                * (rng.random() < 0.8)
            )
        texts.append(" ".join(f"W{word}" for word in words[1:]))
    return texts


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 10**6), (3, 4000), (4, 10**6)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes, packed):
    train_texts = [*generate_markov_texts(1, 300), *EDGE_CASE_TEXTS]
    texts = [*train_texts[-30:], *generate_markov_texts(2, 30), "never seen W1 w1 W0"]
    train_language_model(
        make_documents_df(train_texts), str(tmp_path), order, shard_bytes, packed
    )
    model = LanguageModel.load(spark, str(tmp_path))
    reference = ReferenceNgramModel(train_texts, order)
    assert reference.discounts[order] != language_model.FALLBACK_DISCOUNTS

    context = ("w0", "w1", "w4")[4 - order :]
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)
    for row in score_documents(make_documents_df(texts), model).collect():
        assert row.log10_probability == pytest.approx(reference.score(row.text))
        assert row.perplexity == pytest.approx(
            10 ** (-reference.score(row.text) / row.n_tokens)
        )
    with pytest.raises(FileExistsError):
        train_language_model(make_documents_df(train_texts), str(tmp_path))


def test_model_handles_more_shards_than_words_and_empty_corpus(tmp_path):
    texts = ["a a a a a a", "b"]
    for name, train_texts in {"few": texts[:1], "none": []}.items():
        model = train_language_model(
            make_documents_df(train_texts), str(tmp_path / name), 2, 2
        )
        expected = dict(
            enumerate(map(ReferenceNgramModel(train_texts, 2).score, texts))
        )
        scored_df = score_documents(make_documents_df(texts), model)
        assert to_value_map(scored_df, "doc_id", "log10_probability") == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "sums", [RowSumAggregator(2, 1, 11), PackedSumAggregator(2, 1, 11, fan_out=3)]
)
def test_sharded_sums_match_group_by_including_multi_hop_shuffles(spark, sums):
    def to_records(record_batches):
        id_arrays = (batch["id"].to_numpy() for batch in record_batches)
        return ([n % 7 << 50, n % 300 * (n % 3 > 0), n] for n in id_arrays)

    def receive_shards(record_batches):
        for _, group in batches.groups(record_batches, "shard"):
            yield sums.receive(group)[1]

    ids_df = spark.range(20_000, numPartitions=5)
    sharded_df = sums.add_up(sums.send(ids_df, to_records).repartition("shard"))
    sharded_df = sharded_df.sortWithinPartitions("shard")
    totals_df = batches.map_batches(
        sharded_df, receive_shards, "a long, b long, total long"
    )
    keyed_df = ids_df.selectExpr(
        "shiftleft(id % 7, 50) a", "if(id % 3 > 0, id % 300, 0) b", "id"
    )
    assert sorted(totals_df.collect()) == sorted(
        keyed_df.groupBy("a", "b").sum("id").collect()
    )


def test_remote_hash_table_round_trip_with_multiple_shards_per_file(
    tmp_path, monkeypatch
):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    original_locate = shared_files._locate
    monkeypatch.setattr(
        shared_files,
        "_locate",
        lambda uri: (remote_fs, uri[6:]) if "far://" in uri else original_locate(uri),
    )
    monkeypatch.setattr(hash_arrays, "MAX_VOLUMES", 2)
    table = hash_arrays.HashTable("far://model", "test", shards=5, width=2)
    ids = np.arange(1, 800_001, dtype=np.uint64)
    hashes = arrays.mix64(ids)
    shard_ids = hash_arrays.shard_of(hashes, 5)
    # The first four shards need 1-, 2-, 4- and 1-byte codes respectively; the fifth stays empty.
    moduli = np.array([3, 1000, 10**9, 1, 1], np.uint64)
    rows = np.column_stack(
        [ids % moduli[shard_ids], np.full(len(ids), 2**40, np.uint64)]
    )
    is_stored = (ids % 2 == 0) & (shard_ids < 4)
    for file_index in range(2):
        with table.writer(file_index) as append:
            for shard_id in range(file_index, 4, 2):
                indices = np.flatnonzero(is_stored & (shard_ids == shard_id))
                indices = indices[np.argsort(hashes[indices])]
                append(shard_id, hashes[indices], list(rows[indices].T))
    assert (table.get(hashes) == rows * is_stored[:, None]).all()


def test_writer_count_scales_with_shards_despite_volume_limit(tmp_path, monkeypatch):
    assert hash_arrays.HashTable("", "", shards=1_000_000, width=1).files >= 125_000
    monkeypatch.setattr(hash_arrays, "MAX_VOLUMES", 3)
    table = hash_arrays.HashTable(tmp_path.as_uri(), "test", shards=100, width=5)
    ids = np.arange(1, 20_001, dtype=np.uint64)
    hashes = np.sort(arrays.mix64(ids))
    shard_ids = hash_arrays.shard_of(hashes, 100)
    rows = ids[:, None] % np.arange(3, 8, dtype=np.uint64)
    is_stored = (ids % 3 > 0) & (shard_ids != 7)
    assert table.files == 15
    for file_index in range(table.files):
        with table.writer(file_index) as append:
            for shard_id in set(range(file_index, 100, table.files)) - {7}:
                shard_mask = is_stored & (shard_ids == shard_id)
                append(shard_id, hashes[shard_mask], list(rows[shard_mask].T))
    assert (table.get(hashes) == rows * is_stored[:, None]).all()


def test_report_uses_only_training_fold_counts(spark, sample_dir):
    texts = to_value_map(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    report = index_by_key(queries.language_model_scores(spark, sample_dir), "doc_id")
    tokens_by_doc = {
        doc_id: [*spaced_words(text), END] for doc_id, text in texts.items()
    }
    counts = Counter(
        t
        for n, tokens in tokens_by_doc.items()
        if not report[n].held_out
        for t in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert 0 < sum(row.held_out for row in report.values()) < len(texts) / 3
    for doc_id, tokens in tokens_by_doc.items():
        num_in_vocab = sum(token in counts for token in tokens)
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert report[doc_id][2:6] == (
            len(tokens),
            num_in_vocab,
            counts.total(),
            pytest.approx(unigram_score),
        )
