"""Test that pruned vector search returns exactly the same results as a brute-force scan."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import queries, search, statements
from tests.llm.support import assert_matches_sql
from tests.support import make_df, to_value_map

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_vectors, corpus, k):
    results = []
    for query_id, query in query_vectors:
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in corpus
            if n != query_id
        }
        scores = {
            n: min(max(score, -(2**63)), 2**63 - 1) for n, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("reach", "routed"),
    [
        (2, False),
        (300, False),
        (2**30, False),
        (2**62, False),
        (2, True),
        (2**62, True),
    ],
)
def test_top_k_matches_full_scan_with_ties_duplicates_and_large_values(
    reach, routed, request, monkeypatch
):
    if routed:
        monkeypatch.setattr(search, "LANE_QUERIES", 15)
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(1)
    vectors = [
        rng.integers(-reach, reach, rng.choice([0, 5, 6, 6])).tolist()
        for _ in range(200)
    ]
    corpus = [(n - 20, vectors[n % 200] if n % 3 else vectors[1]) for n in range(300)]
    invalid_rows = [(None, [1]), (1000, None), (1001, [reach, None])]
    result_df = search.top_k(
        make_df(VECTORS_SCHEMA, corpus[::7] * 2 + invalid_rows),
        make_df(VECTORS_SCHEMA, corpus + corpus[:9] + invalid_rows),
        4,
        skip_own_id=True,
        block_vectors=4,
        shard_vectors=80,
        batch_queries=30,
    )
    assert sorted(result_df.collect()) == reference_top_k(corpus[::7], corpus, 4)


@pytest.mark.parametrize(
    ("zones_bytes", "share"), [(search.ZONES_BYTES, 0.05), (1200, 0.2)]
)
def test_prunes_most_blocks_of_clustered_vectors_regardless_of_id_order(
    zones_bytes, share, monkeypatch, as_if_large
):
    monkeypatch.setattr(search, "ZONES_BYTES", zones_bytes)
    monkeypatch.setattr(search, "SAMPLE_BYTES", 1 << 18)
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.integers(-100, 100, (256, 16)), 32, axis=0)
    vectors = rng.permutation(centroids + rng.integers(-5, 5, centroids.shape))
    corpus = make_df(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = search.VectorIndex.build(corpus, shard_vectors=512)
    actual = sorted(index.search(corpus.filter("vec_id % 50 = 0"), 5).collect())
    expected = np.argsort(-vectors[::50] @ vectors.T, axis=1, kind="stable")[:, :5]
    assert [row.vec_id for row in actual] == expected.ravel().tolist()
    assert index.shards == 16
    assert 0 < index.blocks_scored.value < share * len(expected) * len(vectors) / 32


def test_duplicates_spread_across_shards_and_small_query_set_avoids_index_shuffle(
    capsys,
):
    rng = np.random.default_rng(3)
    rows = [
        (n, rng.integers(-9, 9, 4).tolist() if n % 3 else [20] * 4) for n in range(3000)
    ]
    index = search.VectorIndex.build(make_df(VECTORS_SCHEMA, rows), shard_vectors=200)
    shard_sizes = index.blocks.groupBy("shard").agg(F.sum(F.size("ids")).alias("size"))
    assert max(row.size for row in shard_sizes.collect()) < 400
    result_df = index.search(make_df(VECTORS_SCHEMA, rows[:9]), 3, skip_own_id=True)
    assert sorted(result_df.collect()) == reference_top_k(rows[:9], rows, 3)
    result_df.explain()
    exchanges = re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out)
    assert set(exchanges) == {"query_id"}


def test_top_k_with_fewer_than_k_candidates():
    corpus = make_df(VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    assert sorted(search.top_k(corpus.filter("vec_id = 1"), corpus, 5).collect()) == [
        (1, 1, 1, 4),
        (1, 2, 2, -6),
    ]


def test_quantise_rounds_down_and_drops_invalid_vectors():
    rows = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings = make_df("vec_id bigint, embedding array<float>", list(enumerate(rows)))
    assert to_value_map(search.quantise(embeddings), "vec_id", "vector") == {
        0: [128, -1],
        5: [],
    }


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(report, statements.NEAREST_VECTORS, sample_dir)
