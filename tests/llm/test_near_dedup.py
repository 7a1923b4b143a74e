"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm import linking, near_dedup, queries, rare_shingles, statements
from depotflow.llm.components import connected_components
from depotflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_random_text,
    spaced_words,
)
from tests.support import assert_same_rows, make_df, to_value_map


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    edges = [
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build exact duplicates, near-threshold variants, a chain of edits and texts sharing a footer."""
    rng = Random(1)

    def replace_words(text, num_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = generate_random_text(rng, 1)
        return " ".join(words)

    duplicate_text, base_text, footer, *chain = (
        generate_random_text(rng, 100) for _ in range(4)
    )
    for _ in range(40):
        chain.append(replace_words(chain[-1], 2))
    variants = [replace_words(base_text, rng.randint(1, 8)) for _ in range(60)]
    with_footer = [f"{generate_random_text(rng, 25)} {footer}" for _ in range(30)]
    at_threshold = ["a b c d e", "A b c d e f", "a b c d e g h"]
    texts = [
        *[duplicate_text] * 70,
        *variants,
        *chain,
        *with_footer,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("length", [2, 5])
def test_groups_match_pairwise_reference(texts, length):
    groups = near_duplicate_groups(
        make_documents_df(texts), SimilarityConfig(shingle_words=length)
    )
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, length)


@pytest.mark.parametrize("family_size", [2, 1000])
def test_group_splitting_and_representatives_preserve_components(
    texts, monkeypatch, family_size
):
    monkeypatch.setattr(near_dedup, "FAMILY_SIZE", family_size)
    monkeypatch.setattr(linking, "_FIRST_PASS_SPLIT", 2)
    monkeypatch.setattr(near_dedup, "CHUNK_SIGNATURES", 6)
    monkeypatch.setattr(near_dedup, "CHUNK_BYTES", 5000)
    groups = near_duplicate_groups(
        make_documents_df(texts), SimilarityConfig(shingle_words=2)
    )
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, 2)


def generate_templated_pages(rng, count, suffix_word_counts, vocabulary=None):
    """Generate pages that share a 300-word template, each followed by a random suffix."""
    template = generate_random_text(rng, 300)
    suffix_sizes = (rng.choice(suffix_word_counts) for _ in range(count))
    if vocabulary is None:
        return [
            f"{template} {generate_random_text(rng, size)}" for size in suffix_sizes
        ]
    return [
        f"{template} {' '.join(rng.choices(vocabulary, k=size))}"
        for size in suffix_sizes
    ]


def test_splitting_large_groups_by_rare_shingles_preserves_components(
    texts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "CROWD_SIGNATURES", 0)
    monkeypatch.setattr(near_dedup, "CROWD_TEXTS", 0)
    monkeypatch.setattr(near_dedup, "CHUNK_SIGNATURES", 32)
    monkeypatch.setattr(near_dedup, "CHUNK_BYTES", 50_000)
    rng = Random(6)
    texts = texts + generate_templated_pages(rng, 60, range(33, 48))
    texts += generate_templated_pages(rng, 90, [44, 52], vocabulary="abcdefghijklm")
    groups = near_duplicate_groups(
        make_documents_df(texts), SimilarityConfig(shingle_words=2)
    )
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, 2)


@pytest.mark.parametrize(
    "vocabulary", [None, generate_random_text(Random(0), 200).split()]
)
def test_rare_shingles_prune_most_non_duplicate_templated_pages(vocabulary):
    pages = generate_templated_pages(Random(7), 1500, [50], vocabulary)
    pages += [f"{page} extra" for page in pages[:10]]
    candidates_df = make_documents_df(pages).selectExpr(
        "0L AS group", "doc_id", "1 AS weight", "text AS content"
    )
    groups = to_value_map(
        rare_shingles.regroup_by_rare_shingles(candidates_df, 2, 80), "doc_id", "group"
    )
    assert all(groups[doc_id] == groups[1500 + doc_id] for doc_id in range(10))
    assert len(groups) < 30 and len(set(groups.values())) >= 10


def test_either_document_version_can_match_without_merging_groups():
    rng = Random(8)
    text_a = generate_random_text(rng, 60)
    text_b = generate_random_text(rng, 60)
    docs = make_df(
        DOCUMENTS_SCHEMA,
        [(-1, text_a), (0, text_b), (1, "stub"), (2, "stub"), (3, "a"), (4, "a")],
    )
    previous_df = make_df(
        DOCUMENTS_SCHEMA,
        [
            (1, f"{text_a} stub"),
            (2, f"{text_b} stub"),
            (4, generate_random_text(rng, 9)),
        ],
    )
    deduped_df = drop_near_duplicates(docs, other_versions=previous_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [-1, 0, 3]


def test_shared_footer_produces_few_lsh_candidates():
    rng, config = Random(5), SimilarityConfig()
    footer = generate_random_text(rng, 50)
    docs = make_documents_df(
        f"{generate_random_text(rng, 90)} {footer}" for _ in range(900)
    )
    signatures_df = near_dedup._compute_signatures(docs, config)
    assert near_dedup._find_bucket_candidates(signatures_df, config).count() < 18
    assert (
        near_dedup._find_bucket_candidates(
            signatures_df, SimilarityConfig(shared_bands=1)
        ).count()
        > 18
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng, texts = Random(2), []
    for _ in range(300):
        words = [
            f"{word}{n}" for n, word in enumerate(generate_random_text(rng, 50).split())
        ]
        texts += [" ".join(words[:40]), " ".join(words[10:])]
    _, signatures = SimilarityConfig(shingle_words=1).signatures(pa.array(texts))
    matches = signatures[0::2] == signatures[1::2]
    for half in np.hsplit(matches, 2):
        assert half.mean() == pytest.approx(0.6, abs=0.01)
    assert matches.mean(axis=1).var() < 1.2 * 0.6 * 0.4 / matches.shape[1]


def test_signature_covers_entire_long_text():
    words = generate_random_text(Random(3), 150_000).split()
    texts = pa.array([" ".join(words), "between", " ".join(reversed(words))])
    _, signatures = SimilarityConfig(shingle_words=1).signatures(texts)
    assert (signatures[0] == signatures[2]).all()


def test_connected_components_handles_long_path_star_and_self_loop(as_if_large):
    path = Random(4).sample(range(-20, 40), 60)
    edges = [
        *pairwise(path),
        *((n, 999) for n in range(100, 200)),
        (500, 500),
        (100, 999),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df("a bigint, b bigint", edges))
    assert to_value_map(components_df, "doc_id", "component_id") == {
        n: c for n, c in expected.items() if n != c
    }


def test_keeps_one_document_per_group():
    rows = [
        (5, "x y z"),
        (2, "X  y z"),
        (9, "x y z"),
        (9, "x y z"),
        (None, "x y z"),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(make_df(DOCUMENTS_SCHEMA, rows))
    assert_same_rows(deduped_df.collect(), [(2, "X  y z"), (None, "x y z"), (7, None)])


def test_near_duplicate_report_matches_sql(spark, sample_dir):
    report = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(report, statements.NEAR_DUPLICATE_COMPONENTS, sample_dir)
