"""Tests for the corpus pipeline stages, reports and CLI, including edge-case and empty inputs."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depotflow.llm import __main__ as command_line
from depotflow.llm.language_model import LanguageModel
from depotflow.llm.queries import read_table
from depotflow.llm.token_files import read_token_files
from depotflow.session import run_concurrently
from depotflow.sources.schemas import Table
from depotflow.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_random_text,
)
from tests.support import assert_same_rows, index_by_key, write_tables

# Input column names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """_work0 _WORK1 key row label size group spans items n_hit n_tokens toxicity lang_pred
    lines_removed pii_spans sanitised_text draw start ids kept weight content held_out""".split()
DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, n_chars bigint, `a.b` int, "
    + ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS),
)
LABELS = Table("labels", "doc_id bigint, toxic int, text string, label string")
BENCHMARK = Table("benchmark", "item_id bigint, text string, doc_id string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, vector string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn int, role string, text string"
)


def write_corpus_tables(directory, docs, labels=(), items=(), embeddings=()):
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "own") | {"a.b": 1, "lang": "xx"}
    rows = [
        extra_columns | {"doc_id": n, "text": t, "n_chars": len(t or "")}
        for n, t in docs
    ]
    tables = {
        DOCUMENTS: rows,
        LABELS: [(*row, "own", "own") for row in labels],
        BENCHMARK: [(*row, "own") for row in items],
        EMBEDDINGS: [(*row, "own") for row in embeddings],
        CONVERSATIONS: [(1, None, None, row["text"]) for row in rows],
    }
    return write_tables(directory, tables)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    docs = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (None, None)]
    docs.append((99, generate_random_text(Random(1), 200_000)))
    labels = [(4, 0), (4, 0), (5, None), (None, 1), (0, 1), (77, 1)]
    items = [(None, None), (1, ""), (1, "absent words")]
    embeddings = [(0, [1.0]), (0, [1.0]), (None, [1.0]), (1, None), (2, [2.0])]
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd"), docs, labels, items, embeddings
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(2)
    clean = {
        n: f"{generate_random_text(rng, 70)}\n{generate_random_text(rng, 70)}"
        for n in range(60)
    }
    # "wuzzock" is a synthetic toxic term.
    toxic = {
        n: f"{generate_random_text(rng, 30)} wuzzock {generate_random_text(rng, 30)}"
        for n in range(100, 120)
    }
    benchmark_item = generate_random_text(rng, 20)
    unique_line = generate_random_text(rng, 40)
    injected = {
        200: clean[0],
        201: f"{unique_line}\n{clean[1].splitlines()[0]}",
        300: clean[2].replace("\n", " "),
        400: f"{generate_random_text(rng, 50)} {benchmark_item}",
    }
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic][5:-5]]
    input_dir = write_corpus_tables(
        tmp_path, (clean | toxic | injected).items(), labels, [(1, benchmark_item)]
    )

    docs = read_table(spark, input_dir, "documents")
    removed_ids = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        result = stage(step(spark, docs, input_dir), name)
        assert result.dtypes == docs.dtypes
        removed_ids[name], docs = (
            index_by_key(docs, "doc_id").keys() - index_by_key(result, "doc_id").keys(),
            result,
        )
    assert removed_ids == {
        "toxicity": toxic.keys(),
        "line_dedup": set(),
        "near_dedup": {200, 300},
        "decontamination": {400},
    }
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
    pieces = index_by_key(corpus_pipeline.run(spark, input_dir), "doc_id")
    assert {n: unpack_token_ids(piece.ids) for n, piece in pieces.items()} == {
        n: reference_token_ids(text) for n, text in (clean | {201: unique_line}).items()
    }


def test_exact_duplicates_with_short_lines_are_removed_before_packing(spark, tmp_path):
    rng = Random(3)
    texts = [
        "\n".join(f"{n}.{line} {generate_random_text(rng, 3)}" for line in range(n))
        for n in range(1, 41)
    ]
    texts += [
        f"\n \n{generate_random_text(rng, 3)}\n\n{generate_random_text(rng, 70)}\nend\n",
        f"\n{generate_random_text(rng, 3)}\n",
    ]
    input_dir = write_corpus_tables(tmp_path, enumerate(texts * 3))
    pieces = index_by_key(corpus_pipeline.run(spark, input_dir), "doc_id")
    assert {n: unpack_token_ids(piece.ids) for n, piece in pieces.items()} == {
        n: reference_token_ids(text) for n, text in enumerate(texts)
    }


def test_drops_near_duplicates_entirely_and_keeps_shared_clean_passages_once(
    spark, tmp_path
):
    rng = Random(4)

    def make_lines(count):
        return [generate_random_text(rng, 15) for _ in range(count)]

    def edit_lines(original, *indices):
        return [
            f"{line} changed" if n in indices else line
            for n, line in enumerate(original)
        ]

    article = make_lines(30)
    report = make_lines(30)
    story = make_lines(30)
    footer = make_lines(2)
    item = make_lines(1)
    quoted, reprinted, appended, unique, context = (make_lines(2) for _ in range(5))
    lines_by_doc = {
        1: article + footer,
        # Near-duplicates that line deduplication reduces to their changed lines.
        2: edit_lines(article, 3, 20) + footer,
        3: edit_lines(article, 29),
        # Two passages first occur in a contaminated document; one is the entire text of document 6.
        4: make_lines(3) + quoted + item + reprinted,
        5: unique + quoted,
        6: reprinted,
        # Likewise, a passage first occurs in a near-duplicate and is the entire text of document 10.
        7: report + footer,
        8: report + appended,
        9: context[:1] + appended + context[1:] + footer,
        10: appended,
        # The document retained from this duplicate group is the contaminated one.
        11: story + item,
        12: story,
        13: make_lines(2) + item + footer,
    }
    expected = {
        1: article + footer,
        4: quoted + reprinted,
        5: unique,
        7: report,
        9: context[:1] + appended + context[1:],
        11: story,
    }
    texts = [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    input_dir = write_corpus_tables(tmp_path, texts, items=[(1, item[0])])
    docs = read_table(spark, input_dir, "documents")
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, input_dir), name)
    assert {row.doc_id: row.text.split("\n") for row in docs.collect()} == expected
    assert (
        docs.count()
        == docs.filter(F.length("text") == F.col("n_chars")).count()
        == len(expected)
    )


def test_near_dedup_ignores_unrelated_source_text_with_same_id(spark, tmp_path):
    rng = Random(5)
    input_dir = write_corpus_tables(
        tmp_path, enumerate([generate_random_text(rng, 40)] * 2)
    )
    docs = make_documents_df(
        [generate_random_text(rng, 40), generate_random_text(rng, 40)]
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, input_dir)
    assert_same_rows(deduped_df.collect(), docs.collect())


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_edge_case_rows_and_colliding_columns(
    spark, odd_folder, name, step
):
    docs = read_table(spark, odd_folder, "documents")
    result = step(spark, docs, odd_folder)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.collect(), docs.collect())


def count_report_rows(spark, input_dir):
    reports = command_line.REPORTS | {"pipeline": corpus_pipeline.run}
    actions = (
        lambda report=report: report(spark, input_dir).collect()
        for report in reports.values()
    )
    return dict(zip(reports, map(len, run_concurrently(spark, *actions))))


def test_all_reports_handle_edge_case_rows(spark, odd_folder):
    texts = [row.text for row in read_table(spark, odd_folder, "documents").collect()]
    num_pieces = sum(-(-len(reference_token_ids(text)) // 1024) for text in texts)
    counts = count_report_rows(spark, odd_folder)
    assert len(counts) == 14
    assert counts == dict.fromkeys(counts, len(texts)) | {
        "packed_pieces": num_pieces,
        "pipeline": num_pieces,
        "nearest_vectors": 1,
        "conversation_trie": len(texts) + 1,
        "spelling_groups": 0,
        "near_duplicate_components": len(EDGE_CASE_TEXTS) + 1,
    }


def test_all_reports_handle_empty_tables(spark, tmp_path):
    assert set(
        count_report_rows(spark, write_corpus_tables(tmp_path, [])).values()
    ) == {0}


def test_cli_writes_report(spark, odd_folder, tmp_path):
    output_dir = str(tmp_path / "found")
    command_line.main(
        ["nearest_vectors", "--input", odd_folder, "--output", output_dir]
    )
    assert spark.read.parquet(output_dir).collect() == [(0, 1, 2, 256 * 512)]


def test_cli_exports_token_files_sequences_and_model(spark, tmp_path):
    input_dir = write_corpus_tables(tmp_path, [(1, "two words")])
    for name in command_line.EXPORTS:
        command_line.main(
            [name, "--input", input_dir, "--output", f"{tmp_path}/{name}"]
        )
    expected_ids = reference_token_ids("two words")
    assert (
        unpack_token_ids(read_token_files(spark, f"{tmp_path}/token_files").first().ids)
        == expected_ids
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/training_sequences").collect()
    assert unpack_token_ids(sequence.ids) == expected_ids + [0] * (
        1024 - len(expected_ids)
    )
    assert LanguageModel.load(spark, f"{tmp_path}/language_model").tokens == 3


def test_cli_exports_spell_corrected_and_quality_filtered_documents(spark, tmp_path):
    # "lantrn" is a synthetic misspelling.
    quality_text = generate_random_text(Random(6), 80)
    input_dir = write_corpus_tables(
        tmp_path, [(1, "lantern " * 25), (2, "lantrn " * 5), (3, quality_text)]
    )

    def run_export(name):
        command_line.main(
            [name, "--input", input_dir, "--output", f"{tmp_path}/{name}"]
        )
        return {
            row.doc_id: row.text
            for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        }

    assert run_export("respelled_documents") == {
        1: "lantern " * 25,
        2: "lantern " * 5,
        3: quality_text,
    }
    assert run_export("quality_documents") == {3: quality_text}


def test_pipeline_resumes_from_work_directory(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    input_dir = write_corpus_tables(
        tmp_path, [(1, "kept"), (2, "a test item")], items=[(1, "test item")]
    )
    for output_dir in (f"{tmp_path}/first", f"{tmp_path}/again"):
        corpus_pipeline.main(
            ["--input", input_dir, "--output", output_dir, "--work", f"{tmp_path}/work"]
        )
        (piece,) = spark.read.parquet(output_dir).collect()
        assert unpack_token_ids(piece.ids) == reference_token_ids("kept")
        assert "decontamination" in capsys.readouterr().out
    assert len(list(tmp_path.glob("work/packing-*"))) == 1
