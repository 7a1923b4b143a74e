"""Test that token IDs match the reference tokenizer and round-trip through packing and storage."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotflow.llm import packing, pfor, queries, token_files, tokenizing
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_random_text,
    tokenizer_path,
)
from tests.support import make_df, to_value_map

TEXT_FRAGMENTS = [*"ab.,'s1é  \n\t\r\x1c\x85   　東🙂", "<|endoftext|>", " the", "'ll"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [
        *(generate_random_text(rng, int(rng.expovariate(1 / 20))) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_with_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    encoder = tokenizing.Encoder(tokenizer_path(name).read_text(encoding="utf-8"))

    @settings(max_examples=400)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        expected = [reference_token_ids(text, name) for text in texts]
        assert ids.tolist() == [token_id for row in expected for token_id in row]
        assert lengths.tolist() == list(map(len, expected))

    assert_matches_reference()


@settings(max_examples=100)
@given(st.lists(st.integers(1, 20), max_size=64), st.sampled_from([1, 3, 64]))
def test_tournament_tree_matches_linear_first_fit(lengths, open_bins):
    tree, bin_loads = packing.FirstFit(20, open_bins), []
    for length in lengths:
        bin_id = next(
            (n for n, used in enumerate(bin_loads) if used + length <= 20),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_id == len(bin_loads))
        assert tree.place(length) == (bin_id, bin_loads[bin_id])
        bin_loads[bin_id] += length


def test_first_bin_stays_open_when_group_exceeds_tree_capacity():
    tree = packing.FirstFit(10, 2)
    assert [tree.place(length) for length in (7, 7, 7, 3)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 7),
    ]


def test_duplicate_rows_are_spread_across_packing_groups(as_if_large):
    rows = (
        [(None, None)] * 1201
        + [(7, "one")] * 499
        + [(n, "one two") for n in range(300)]
    )
    docs = make_df(DOCUMENTS_SCHEMA, rows)
    chunks = packing.pack_documents(
        docs, sequence_tokens=64, group_documents=200
    ).collect()
    assert Counter(
        (chunk.doc_id, *unpack_token_ids(chunk.ids)) for chunk in chunks
    ) == Counter((doc_id, *reference_token_ids(text)) for doc_id, text in rows)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(rows)
    assert max(Counter(chunk.sequence_id % 10 for chunk in chunks).values()) < 260
    repacked = packing.pack_documents(docs.repartition(5), None, 64, 200).collect()
    assert Counter(chunk[:-1] for chunk in repacked) == Counter(
        chunk[:-1] for chunk in chunks
    )


def test_packing_preserves_token_ids_with_little_padding(texts):
    docs = make_documents_df(texts)
    chunks = packing.pack_documents(docs, sequence_tokens=64, group_documents=150)
    rows = sorted(chunks.collect())
    ids_by_doc = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    for row in rows:
        assert (row.start, row.length) == (
            len(ids_by_doc[row.doc_id]),
            len(unpack_token_ids(row.ids)),
        )
        ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    assert ids_by_doc == {n: reference_token_ids(text) for n, text in enumerate(texts)}
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            len(ids_by_sequence[row.sequence_id]),
            len(ids_by_doc[row.doc_id]),
        )
        ids_by_sequence[row.sequence_id] += unpack_token_ids(row.ids)
    sizes = list(map(len, ids_by_sequence.values()))
    assert max(sizes) == 64 and sum(sizes) > 0.97 * 64 * len(sizes)

    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(chunks, 64, pad_id=7).collect()
    } == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [7] * (64 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert (
        sorted(packing.pack_documents(docs.repartition(5), None, 64, 150).collect())
        == rows
    )
    assert sorted(packing.pack_documents(docs, None, 64, 150, seed=1).collect()) != rows


@settings(max_examples=200)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.floats(0, 100))
def test_pfor_blocks_round_trip_at_any_bit_width(
    size, typical_bits, outlier_bits, percentile
):
    rng = np.random.default_rng(size)
    values = rng.integers(
        1 << np.where(rng.random(size) < 0.07, outlier_bits, typical_bits)
    )
    data, sizes = pfor.encode(values, percentile)
    assert (pfor.decode(data, np.cumsum(sizes) - sizes)[:size] == values).all()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32)
    values[5] = 1000 + (0x0102 << 2) + 1
    data, _ = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100] * 32) + bytes([5, 0x02, 0x01])


def test_token_files_are_sorted_by_doc_id_and_support_random_access(
    spark, texts, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rows = [(None, "no id"), *((3 * n - 50, text) for n, text in enumerate(texts))]
    rows.append(rows[-1])
    docs = make_df(DOCUMENTS_SCHEMA, Random(2).sample(rows, len(rows)))
    output_dir = tmp_path / "with space"
    manifest = token_files.write_token_files(
        docs, str(output_dir), file_tokens=1500
    ).collect()
    assert len(manifest) > 8

    expected = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, expected), initial=0)
    stored_rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]

    token_stream = [token_id for ids in expected for token_id in ids]
    entry = max(manifest, key=lambda entry: entry.n_tokens)
    with pa.OSFile(str(output_dir / entry.file)) as source:
        token_file = token_files.TokenFile(source)
        expected_ids = token_stream[entry.start :][: entry.n_tokens]
        for start, stop in [(0, 0), (127, 129), (300, 1111), (1400, 10**9)]:
            assert token_file.ids(start, stop).tolist() == expected_ids[start:stop]
    with pytest.raises(ValueError, match="not a complete token file"):
        token_files.TokenFile(
            pa.BufferReader((output_dir / entry.file).read_bytes()[:-1])
        )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(output_dir))


def test_report_checksums_match_reference_token_ids(spark, sample_dir):
    texts = to_value_map(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in texts.items()
    }
    report = queries.token_file_round_trip(spark, sample_dir)
    assert to_value_map(report, "doc_id", "ids_crc32") == {
        n: zlib.crc32(ids) for n, ids in ids_by_doc.items()
    }
    for chunk in queries.packed_pieces(spark, sample_dir).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
