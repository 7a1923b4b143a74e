"""Helpers for small test corpora. All text, names and numbers are synthetic."""

import os
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import assert_same_rows, make_df, run_sql

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "one",
    "ÄRGER im Büro, naïve café 東京 🙂 x\0y",
    "1234 ... !!!",
    "no break  wide　 \nend  ",
    "y" * 5000,
    "the same two " * 300,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus with three partitions, using each text's index as its ``doc_id``."""
    return make_df(DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)


def generate_random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate text from random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def find_word_matches(text: str | None) -> list[re.Match]:
    lowercase_text = (text or "").translate(_LOWER_ASCII)
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode ``text`` directly with the tokenizers library and append the EOS token ID."""
    return [*plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())
