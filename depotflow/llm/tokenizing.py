"""Encode text with a ``tokenizers`` file, caching the token ids of each word per worker."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from depotflow.llm import arrays
from depotflow.llm.words import split_at_offsets, to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
# Per-worker cache capacity in words. Each entry takes about 50 bytes.
REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 500


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file, by default the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def id_bytes(
    ids: np.ndarray, lengths: np.ndarray, dtype: str | np.dtype = "<u4"
) -> pa.Array:
    """Serialize each row of token ids to a binary value, as little-endian uint32 by default."""
    ids = ids.astype(dtype, copy=False)
    return split_at_offsets(ids, arrays.offsets(lengths) * ids.itemsize)


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so words can be encoded independently, and
    most are cache hits. Other tokenizers fall back to encoding whole texts. As in ``tokenizers``,
    a special token that appears literally in a text is encoded as that token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.min_scalar_type(max(vocabulary.values()))
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, self.dtype)
        self._id_bounds = np.zeros(1, np.int64)

    def encode(
        self, texts: pa.Array, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ids, with ``end_id`` after each text, and per-text counts. Nulls are empty."""
        ids, bounds = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self.dtype)
        return ids, arrays.offsets([len(row) for row in ids_per_text])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_utf8_buffer(texts)
        word_bounds = _word_boundaries(np.frombuffer(data, np.uint8), text_bounds)
        words = split_at_offsets(data, word_bounds).dictionary_encode()
        slots = self._slots(words.dictionary)
        starts = self._id_bounds[slots]
        stops = self._id_bounds[slots + 1]
        word_indices = words.indices.to_numpy()
        lengths = (stops - starts)[word_indices]
        ids = self._ids[arrays.concat_ranges(starts[word_indices], lengths)]
        return ids, arrays.offsets(lengths)[np.searchsorted(word_bounds, text_bounds)]

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache slots of the distinct ``words``, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the frequent ones.
            self._words = self._words[: REMEMBERED_WORDS // 2]
            self._id_bounds = self._id_bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._id_bounds[-1]]
        input_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return slots

    def _remember(self, words: pa.Array) -> None:
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = (
            self._tokenizer.encode(
                word_strings[start : start + _WORDS_PER_CALL],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for start in range(0, len(word_strings), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        self._words = pa.concat_arrays([self._words, words])
        self._id_bounds = np.concatenate([self._id_bounds, len(self._ids) + id_ends])
        self._ids = np.concatenate([self._ids, ids])


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            content.isascii()
            and not context_sensitive
            and not set(content) & set(" \n.,")
        )

    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits at the start of whitespace, and between a letter and a full stop or comma.
    """
    before, after = data[:-1], data[1:]
    is_non_space = before > ord(" ")
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_non_space[1:] &= data[:-2] != 0xC2
    is_non_space[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = (before >= ord("a")) & (before <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = is_non_space & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
