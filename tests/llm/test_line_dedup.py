"""Tests that line deduplication removes repeated chunks and preserves all other content."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from depotflow.llm import line_dedup
from depotflow.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
)
from tests.support import make_df, to_value_map


def filled(text):
    return [line for line in (text or "").encode().split(b"\n") if line.strip()]


def collect_remaining_lines(df):
    return [filled(row.text) for row in df.orderBy("doc_id").collect()]


def is_removable_run(run, chunking):
    sizes = [len(line.strip()) for line in run]
    meets_min_size = len(run) >= chunking.min_lines and sum(sizes) >= chunking.min_bytes
    return meets_min_size or max(sizes) >= (chunking.paragraph_bytes or math.inf)


def reference_seeds(lines, chunking):
    hashes = np.array([xxhash.xxh64_intdigest(line, 42) for line in lines], np.uint64)
    rolling, min_lines = hashes.copy(), chunking.min_lines
    for lag in range(1, chunking.window):
        rolling[lag:] ^= (hashes << lag | hashes >> 64 - lag)[:-lag]
    rolling, candidates = rolling.view(np.int64), range(
        min_lines, len(lines) - min_lines + 1
    )
    boundaries = [
        i
        for i in candidates
        if rolling[i] == min(rolling[i - min_lines + 1 : i + min_lines])
    ]
    long_line_indices = [
        n
        for n, line in enumerate(lines)
        if len(line.strip()) >= chunking.long_line_bytes
    ]
    return (
        [
            *pairwise([0, *boundaries, len(lines)]),
            *((n, n + 1) for n in long_line_indices),
        ]
        if lines
        else []
    )


def reference_dedup(texts, chunking=ChunkingConfig(), keep_first=True):
    """Return the non-blank lines left after seed-and-extend deduplication against first occurrences."""
    docs, first_seen, removed = (
        [dict(enumerate(filled(text))) for text in texts],
        {},
        set(),
    )
    for doc_id, doc in enumerate(docs):
        lines = list(doc.values())
        runs = [(first_seen.setdefault((None, *lines), doc_id), 0, range(len(lines)))]
        for start, stop in sorted(reference_seeds(lines, chunking)):
            source_id, source_start = first_seen.setdefault(
                tuple(lines[start:stop]), (doc_id, start)
            )
            offset = start - source_start
            while doc.get(start - 1, "") == docs[source_id].get(start - 1 - offset):
                start -= 1
            while doc.get(stop, "") == docs[source_id].get(stop - offset):
                stop += 1
            if is_removable_run(lines[start:stop], chunking):
                runs.append((source_id, offset, range(start, stop)))
        for source_id, offset, line_indices in (
            run for run in runs if run[:2] != (doc_id, 0)
        ):
            removed |= {(doc_id, i) for i in line_indices}
            removed |= {(source_id, i - offset) for i in line_indices if not keep_first}
    return [
        [doc[i] for i in doc if (doc_id, i) not in removed]
        for doc_id, doc in enumerate(docs)
    ]


def count_lines_in_repeated_runs(texts):
    """Yield the number of lines in repeated runs per text, comparing all runs by brute force."""
    seen = set()
    for lines in map(filled, texts):
        repeated = set(range(len(lines))) if (None, *lines) in seen else set()
        seen.add((None, *lines))
        for start, stop in combinations(range(len(lines) + 1), 2):
            if (run := tuple(lines[start:stop])) in seen and is_removable_run(
                run, ChunkingConfig()
            ):
                repeated.update(range(start, stop))
            seen.add(run)
        yield len(repeated)


@pytest.fixture(scope="module")
def texts():
    """Build texts from shared and unique passages; about a third duplicate a single text."""
    rng = Random(1)

    def make_passage():
        return "\n".join(
            generate_random_text(rng, rng.choice([0, 2, 9, 60]))
            for _ in range(rng.randint(1, 12))
        )

    shared_passages = [make_passage() for _ in range(6)]
    mixed_texts = [
        "\n".join(rng.choice([*shared_passages, make_passage()]) for _ in range(4))
        for _ in range(60)
    ]
    return [*mixed_texts, *EDGE_CASE_TEXTS, *[mixed_texts[7]] * 35]


@pytest.mark.parametrize(
    ("chunking", "keep_first"),
    [(ChunkingConfig(), True), (ChunkingConfig(3, 3, paragraph_bytes=200), False)],
)
def test_dedup_matches_reference(texts, chunking, keep_first):
    result = remove_repeated_chunks(
        make_documents_df(texts), chunking, keep_first=keep_first
    )
    expected = reference_dedup(texts, chunking, keep_first)
    assert collect_remaining_lines(result) == expected != list(map(filled, texts))
    assert all(
        row.text == texts[row.doc_id]
        for row in result.filter("lines_removed = 0").collect()
    )


def test_removes_only_repeated_runs_with_high_recall(texts):
    remaining_lines = collect_remaining_lines(
        remove_repeated_chunks(make_documents_df(texts))
    )
    removed_counts = np.array(
        [len(filled(text)) - len(lines) for text, lines in zip(texts, remaining_lines)]
    )
    repeated_counts = np.array(list(count_lines_in_repeated_runs(texts)))
    assert (
        removed_counts <= repeated_counts
    ).all() and removed_counts.sum() > 0.99 * repeated_counts.sum()
    assert remaining_lines[-35:] == [[]] * 35


def test_dedup_matches_reference_when_all_fingerprints_collide(
    texts, monkeypatch, as_if_large
):
    original_line_chunks = line_dedup.line_chunks
    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: original_line_chunks(*args).withColumn("fingerprint", F.lit(1)),
    )
    assert collect_remaining_lines(
        remove_repeated_chunks(make_documents_df(texts))
    ) == reference_dedup(texts)


def test_keeps_distinct_lines_with_colliding_hashes(monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_line_hash", lambda line: F.xxhash64(F.length(line))
    )
    texts = [f"{'a' * 30}\n{letter * 40}" for letter in "bc"] + [
        f"{'d' * 50}\n{'e' * 60}"
    ] * 2
    result = to_value_map(
        remove_repeated_chunks(make_documents_df(texts)), "doc_id", "text"
    )
    assert result == dict(enumerate([*texts[:3], ""]))


def test_detects_repeated_passage_at_any_offset_without_python_udfs(capsys):
    rng = Random(2)
    passage = [generate_random_text(rng, 8) for _ in range(40)]
    paragraph = generate_random_text(rng, 51)
    prefixes = [
        [generate_random_text(rng, 8) for _ in range(offset)] for offset in range(6)
    ]
    texts = [
        "\n".join([*prefix, *passage, generate_random_text(rng, 3), paragraph])
        for prefix in prefixes
    ]
    result = remove_repeated_chunks(
        make_documents_df(texts), ChunkingConfig(paragraph_bytes=200)
    )
    first_row, *other_rows = sorted(result.collect())
    assert first_row[1:] == (texts[0], 0)
    for row in other_rows:
        assert row.lines_removed > 30 and paragraph not in row.text
        assert row.text.startswith("\n".join(prefixes[row.doc_id]))
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("words", "chunking"),
    [(1, ChunkingConfig(min_bytes=14, long_line_bytes=7)), (12, ChunkingConfig())],
)
def test_fully_removes_runs_of_two_to_eight_lines_in_any_context(words, chunking):
    rng, texts, expected = Random(5), [], []
    for length in range(2, 9):
        run = [
            f"{length}.{i} {generate_random_text(rng, words)}" for i in range(length)
        ]
        for occurrence in range(12):
            before = [f"before {len(texts)}.{i}" for i in range(occurrence % 4)]
            after = [f"after {len(texts)}.{i}" for i in range(occurrence % 3)]
            texts.append("\n".join(before + run + after))
            expected.append("\n".join(before + after) if occurrence else texts[-1])
    result = remove_repeated_chunks(make_documents_df(texts), chunking)
    assert to_value_map(result, "doc_id", "text") == dict(enumerate(expected))


def test_chunks_cover_text_and_boundaries_are_stable_when_lines_are_prepended():
    lines = generate_random_text(Random(6), 300).split()
    texts = ["\n".join([*map(str, range(offset)), *lines]) for offset in range(4)]
    chunks = line_dedup.line_chunks(line_dedup.line_outlines(make_documents_df(texts)))
    aligned_boundaries = set()
    for offset in range(4):
        rows = (
            chunks.filter(f"kind = 'chunk' AND key.doc_id = {offset}")
            .orderBy("first")
            .collect()
        )
        assert [0, *(row.stop for row in rows)] == [
            *(row.first for row in rows),
            300 + offset,
        ]
        assert min(row.stop - row.first for row in rows) == 2 and 80 < len(rows) < 120
        aligned_boundaries.add(
            tuple(row.stop - offset for row in rows if row.stop - offset > 1)
        )
    assert len(aligned_boundaries) == 1


def test_extending_chunk_seeds_removes_entire_menu_of_short_lines():
    rng = Random(7)
    menu = generate_random_text(rng, 14).split()
    contexts = [
        (
            generate_random_text(rng, n % 5).split(),
            generate_random_text(rng, n % 4).split(),
        )
        for n in range(1, 21)
    ]
    texts = ["\n".join(before + menu + after) for before, after in contexts]
    expected = [
        texts[0],
        *("\n".join(before + after) for before, after in contexts[1:]),
    ]
    result = remove_repeated_chunks(
        make_documents_df(texts), ChunkingConfig(long_line_bytes=None)
    )
    assert to_value_map(result, "doc_id", "text") == dict(enumerate(expected))


def test_keeps_short_coincidental_matches_and_single_repeated_lines():
    paragraph = generate_random_text(Random(8), 80)
    texts = [
        "int f(int a) {\n    if (a) {\n        return 1;\n    }\n}\n" + paragraph,
        "void g(void) {\n    for (;;) {\n        wait();\n    }\n}",
        "Is it red?\nYes\nNo\nIs it round?\nYes\nNo\n" + paragraph,
    ]
    result = remove_repeated_chunks(make_documents_df(texts))
    assert to_value_map(result, "doc_id", "text") == dict(enumerate(texts))


def test_deduplicates_very_long_and_self_repeating_texts():
    rng = Random(9)
    lines = [generate_random_text(rng, 4) for _ in range(30_000)]
    block = [generate_random_text(rng, 4) for _ in range(3)]
    texts = [
        "\n".join(doc_lines) for doc_lines in (lines, ["new", *lines[5:]], block * 3000)
    ]
    expected = [texts[0], "new", "\n".join(block)]
    result = remove_repeated_chunks(make_documents_df(texts))
    assert to_value_map(result, "doc_id", "text") == dict(enumerate(expected))


def test_blank_lines_are_removed_within_runs_but_do_not_count_toward_min_lines():
    texts = ["a\n\nHome\n\nb\nx\n\ny", "c\n\nHome\n\nd\nx\n\ny\ne"]
    chunking = ChunkingConfig(min_bytes=2, long_line_bytes=1)
    result = to_value_map(
        remove_repeated_chunks(make_documents_df(texts), chunking), "doc_id", "text"
    )
    assert result == {0: texts[0], 1: "c\n\nHome\n\nd\ne"}


def test_identical_rows_count_as_one_document_and_null_ids_sort_first():
    text_a = generate_random_text(Random(3), 60)
    text_b = generate_random_text(Random(4), 60)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, f"own\n{text_b}"),
        (None, text_b),
        (2, text_a),
    ]
    deduped_df = remove_repeated_chunks(
        make_df(DOCUMENTS_SCHEMA, rows), ChunkingConfig(paragraph_bytes=200)
    )
    result = Counter(map(tuple, deduped_df.collect()))
    assert result == {
        (1, text_a, 0): 2,
        (1, "own", 1): 1,
        (None, text_b, 0): 1,
        (2, "", 1): 1,
    }
