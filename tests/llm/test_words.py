"""Test vectorised word tokenization against a per-text regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from depotflow.llm import arrays, batches
from depotflow.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedBatch
from tests.llm.support import EDGE_CASE_TEXTS, spaced_words, find_word_matches

TEXT_FRAGMENTS = ["a", "B", "é", "É", "🙂", " ", "\n", ".", "\0", "_", "longlonglong"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
)


def make_words(texts, char_class):
    return TokenizedBatch(pa.array(["cut off", *texts], pa.string())[1:], char_class)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = make_words(texts, NON_SPACE)
    expected = [word for text in texts for word in spaced_words(text)]
    assert words.counts.tolist() == [len(spaced_words(text)) for text in texts]
    assert words.phrases(np.arange(len(words)), 1).to_pylist() == [
        w.encode() for w in expected
    ]
    hashes = words.hashes.tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_spans_use_code_point_offsets_and_round_trip_to_word_mask(texts):
    words = make_words(texts, ALPHANUMERIC)
    indices = np.arange(len(words))
    expected = [match.span() for text in texts for match in find_word_matches(text)]
    assert list(zip(*words.code_points(indices, indices))) == expected
    mask = indices % 3 > 0
    assert words.within(words.spans(mask)).tolist() == mask.tolist()


def test_short_text_yields_one_shingle_and_shingles_respect_text_boundaries():
    shingles = make_words(["a b c d", "", "B  c", "b c d"], NON_SPACE).shingles(3)
    assert shingles.counts.tolist() == [2, 0, 1, 1]
    assert shingles.phrases().to_pylist() == [b"a b c", b"b c d", b"b c", b"b c d"]
    first, second, short, duplicate = shingles.hashes().tolist()
    assert second == duplicate and len({first, second, short}) == 3


def test_hash_set_finds_only_its_members():
    hashes = arrays.mix64(np.arange(5000, dtype=np.uint64))
    hash_set = arrays.HashSet(hashes[::7])
    match_indices, ranks = hash_set.find(hashes)
    assert match_indices.tolist() == list(range(0, 5000, 7))
    assert (hash_set.hashes[ranks] == hashes[match_indices]).all()
    assert not len(arrays.HashSet(hashes[:0]).find(hashes)[0])


def test_slice_batches_preserves_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    slices = list(batches.slice_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})]))
    assert len(slices) > 3
    assert [
        text for batch in slices for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS
