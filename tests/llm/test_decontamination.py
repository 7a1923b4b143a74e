"""Tests for exact benchmark n-gram matching, ignoring case and punctuation."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm import queries, statements
from depotflow.llm.decontamination import (
    BenchmarkWindows,
    decontaminate,
    find_contamination,
)
from depotflow.llm.words import ALPHANUMERIC, TokenizedBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    find_word_matches,
)
from tests.support import make_df, to_value_map

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "what is the tallest tower that was ever built of cheese and why"


def reference_contamination_search(text, items, window):
    words = [match[0] for match in find_word_matches(text)]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        size = min(window, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words)):
            if item_words and words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_contamination_matches_reference_regardless_of_benchmark_partitioning(
    part_bytes,
):
    rng = Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice("abcÉ") + rng.choice([" ", ", ", "\n"]) for _ in range(num_words)
        )

    items = [
        (n, generate_text(size))
        for n, size in zip([2, 10, 9, 9, None, 7], [30, 25, 3, 40, 20, 5])
    ]
    items += [(3, None), (4, "?!"), (5, "Naïve CAFé"), items[0]]
    texts = [
        *(generate_text(rng.randrange(60)).upper() for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    rows = find_contamination(
        make_documents_df(texts), make_df(BENCHMARK_SCHEMA, items), 5, part_bytes
    ).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.items) for row in rows} == {
        n: reference_contamination_search(text, items, 5)
        for n, text in enumerate(texts)
    }


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedBatch,
        "hashes",
        property(lambda batch: np.zeros(len(batch), np.uint64)),
    )
    windows = BenchmarkWindows(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    starts, _, matches = windows.occurrences(
        TokenizedBatch(pa.array(["x c d a", "b y"]), ALPHANUMERIC)
    )
    assert starts.tolist() == [1] and windows.items_with(matches) == ["2"]


def test_consecutive_matches_in_long_text_merge_into_one_span():
    row = find_contamination(
        make_documents_df(["a b " * 80_000]), make_df(BENCHMARK_SCHEMA, [(1, "b a")])
    ).first()
    assert (row.n_words, row.n_hit, row.spans) == (160_000, 159_998, [(2, 319_997)])


def test_decontaminate_drops_documents_or_removes_spans():
    nine_words = " ".join(QUESTION.split()[:9])
    docs = make_documents_df([f"Café: {QUESTION.title()}? Answer.", nine_words, None])
    benchmark = make_df(BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert to_value_map(decontaminate(docs, benchmark), "doc_id", "text") == {
        1: nine_words,
        2: None,
    }
    cleaned_texts = to_value_map(
        decontaminate(docs, benchmark, "spans"), "doc_id", "text"
    )
    assert cleaned_texts == {0: "Café: ? Answer.", 1: nine_words, 2: None}
    assert decontaminate(docs, make_df(BENCHMARK_SCHEMA, [])).count() == 3


def test_contamination_report_matches_sql(spark, sample_dir):
    report = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report, statements.BENCHMARK_CONTAMINATION, sample_dir)
    assert not report.filter("contaminated").isEmpty()
