"""Test spelling variant groups against an all-pairs comparison. All words are synthetic."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import kd_tree, spelling
from depotflow.llm.spelling import letter_runs, respell, spelling_variants
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, make_df, index_by_key


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_spelling_variants(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=word)
        if counts[best] >= 5 * counts[word]:
            preferred_forms[word] = best
    for word, n in counts.items():
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, form, root, n, len(neighbours[word]), counts.get(form)


def occurrences(counts):
    words = make_df("word string, n int", list(counts.items()))
    return words.withColumn("form", F.explode(F.sequence(F.lit(1), "n")))


@pytest.mark.parametrize("tree_words", [12, spelling.TREE_WORDS])
def test_variants_match_all_pairs_reference(tree_words):
    rng = Random(1)
    words = ["".join(rng.choices("aaé🙂", k=rng.randrange(9))) for _ in range(900)]
    words += [f"{chr(0x4E00 + n)}{chr(0x4E00 + n % 3)}a" for n in range(90)]
    words += ["y" * 3000, "y" * 3001, "y" * 1500 + "z" + "y" * 1499, "y" * 3003]
    counts = {word: rng.choice([1, 1, 1, 2, 5, 5, 25, 125]) for word in words}
    variants = spelling_variants(occurrences(counts), 0, 1, tree_words=tree_words)
    assert_same_rows(variants.collect(), reference_spelling_variants(counts))


def test_variants_resolve_to_root_and_ties_break_lexicographically(as_if_large):
    chain = {"variant" + "s" * step: 5 ** (step + 1) for step in range(7)}
    counts = chain | {"colouz": 5, "colour": 25, "colouré": 6, "colous": 25}
    too_rare_or_short = {"colours": 4, "color": 500, None: 9}
    rows = index_by_key(
        spelling_variants(occurrences(counts | too_rare_or_short)), "word"
    )
    assert_same_rows(rows.values(), reference_spelling_variants(counts))
    assert {rows[word].root for word in chain} == {"variantssssss"}
    assert (rows["colouz"].form, rows["colouré"].form) == ("colour", None)


def test_candidate_groups_stay_small_for_anagrams_and_shared_prefixes():
    words = ["".join(letters) for letters in permutations("abcdef")]
    words += [f"internationalis{word}" for word in words]
    grouped_df = spelling._assign_candidate_groups(
        make_df("word string, n long", [(word, 5) for word in words]), 50
    )
    sizes = [row["count"] for row in grouped_df.groupBy("group").count().collect()]
    assert max(sizes) <= 50 and sum(sizes) < 8 * len(words)


@pytest.mark.parametrize("surplus", [0, 1])
def test_range_search_matches_full_scan_and_prunes_most_points(surplus):
    points = (
        np.random.default_rng(2).multinomial(8, np.full(20, 0.05), 3000).astype(np.int8)
    )
    points[:40] = points[0]
    tree_ids = np.repeat([0, 1, 2], [2000, 1, 999])
    forest = kd_tree.KdForest(points, np.bincount(tree_ids))
    actual = [
        pair
        for batch in forest.search(points, tree_ids, surplus, 1)
        for pair in zip(*batch)
    ]
    expected = [
        (query_id, point_id)
        for query_id, query in enumerate(points)
        for point_id in np.flatnonzero(
            np.abs(points - query).sum(axis=1) <= 2 * surplus
        )
        if tree_ids[point_id] == tree_ids[query_id]
    ]
    assert sorted(actual) == expected
    assert forest.points_tested < 0.1 * (2000**2 + 999**2)


def test_letter_runs_extracts_latin_letters_and_lowercases_only_ascii():
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE d'Été 2×3 Āb", "long " * 100_000 + "End"]
    expected = Counter(
        (doc_id, run.encode().lower().decode())
        for doc_id, text in enumerate(texts)
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    runs = letter_runs(make_documents_df(texts).withColumn("word", F.lit(1)))
    assert Counter(map(tuple, runs.collect())) == expected


def test_empty_input_returns_no_rows_and_invalid_dominance_raises():
    assert spelling_variants(letter_runs(make_documents_df([]))).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(occurrences({}), dominance=1)


@pytest.mark.parametrize("large", [False, True])
def test_respell_replaces_variants_with_roots_and_preserves_other_data(large, request):
    variants = spelling_variants(
        occurrences({"lanterné": 125, "lantrné": 25, "lantné": 5})
    )
    if large:
        request.getfixturevalue("as_if_large")
    long_text = "word " * 100_000
    cases = [
        (
            1,
            "Lantné, LANTRNé\n2lantrné lantrnés",
            "Lanterné, LANTERNé\n2lanterné lantrnés",
        ),
        (1, "lanterné", "lanterné"),
        *[(None, "lantné", "lanterné")] * 2,
        (2, f"{long_text}lantrné", f"{long_text}lanterné"),
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    schema = "doc_id bigint, text string, n_chars int, root string, key string, _work0 string"
    input_rows, expected = (
        [
            (row[0], row[text_idx], len(row[text_idx] or ""), "own", "own", "own")
            for row in cases
        ]
        for text_idx in (1, 2)
    )
    docs = make_df(schema, input_rows)
    respelled_df = respell(docs, variants)
    assert respelled_df.dtypes == docs.dtypes
    assert_same_rows(respelled_df.collect(), expected)
    assert respell(docs.limit(0), variants).collect() == []
