"""Test masking of PII entities and the terms that disclose them.

All names, addresses and numbers in this file are synthetic.
"""

import hashlib
import math
import re
import time
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotflow.llm import overlaps, queries, word_classes
from depotflow.llm.sanitisation import Policy, find_disclosing_terms, sanitise
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_random_text
from tests.support import make_df, index_by_key, to_value_map

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.- +(é01",
    "256",
    "1.2",
    "a@b.c",
    "000000",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


def reference_pii_entities(text):
    entities = []
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                entities.append((kind, *match.span()))
    return sorted(entities, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_entities_match_reference_regexes(text):
    assert Policy().entities(pa.array([None, text])).get(
        1, []
    ) == reference_pii_entities(text)


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    text = f"{'a' * 300_000} @ {'7' * 300_000} 1.2 {'9' * 5000}.1.1.1 +{'1' * 300_000}"
    assert Policy().entities(pa.array([text])) == {}
    assert time.process_time() - start_time < 10


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    return [
        *(
            f"{generate_random_text(rng, 5)} write to Quillby at qb@mail.example today"
            for _ in range(20)
        ),
        "Ökonom Quillby was seen",
        *(
            f"{generate_random_text(rng, 5)} Dunmere {'and ' * 12} 192.0.2.7"
            for _ in range(5)
        ),
        *(
            f"{generate_random_text(rng, 5)} takes zentrovir for marsh fever"
            for _ in range(5)
        ),
        "once Farrowgate +1 (555) 010-0199",
        *(
            f"{generate_random_text(rng, 5)} write to at today and takes for mail example"
            for _ in range(400)
        ),
        *EDGE_CASE_TEXTS,
    ]


def test_disclosing_term_is_redacted_even_when_entity_is_absent(corpus):
    rows = index_by_key(
        sanitise(make_documents_df(corpus), Policy(spare_plain_words=False)), "doc_id"
    )
    assert rows[0].sanitised_text.endswith(" write to  at [EMAIL] today")
    assert [span.kind for span in rows[0].pii_spans] == ["term", "email"]
    assert (rows[20].pii_spans, rows[20].sanitised_text) == (
        [("term", 7, 14)],
        "Ökonom  was seen",
    )
    # Terms are also redacted when far from their entity, or when it occurs in only one document.
    assert "Dunmere" not in rows[21].sanitised_text
    assert [span.kind for span in rows[21].pii_spans] == ["term", "ip"]
    assert rows[31].sanitised_text == "  [PHONE]"
    for row in (row for doc_id, row in rows.items() if doc_id > 31):
        assert (row.pii_spans, row.sanitised_text) == ([], row.text)


def test_disclosure_is_mutual_information_over_information_content(corpus, as_if_large):
    n_docs = len(corpus)
    pmi = math.log((20 / n_docs) / (20 / n_docs * 21 / n_docs))
    terms = find_disclosing_terms(make_documents_df(corpus)).collect()
    assert min(row.disclosure for row in terms) == pytest.approx(
        pmi / -math.log(20 / n_docs)
    )
    assert (
        find_disclosing_terms(make_documents_df(corpus), Policy(threshold=0.99)).count()
        == len(terms) - 1
    )


@pytest.mark.parametrize(
    ("threshold", "directories"), [(0.6, 0), (0.98, 0), (0.7, 9), (0.9, 9)]
)
def test_disclosure_scores_match_brute_force_including_rare_pairs(
    threshold, directories, monkeypatch
):
    monkeypatch.setattr(overlaps, "TILE_ROWS", 4 if directories else 1024)
    rng = Random(2)
    texts = []
    docs_by_term = {}
    docs_by_entity = {}
    for doc_id in range(200):
        words = [f"w{int(400 * rng.random() ** 3)}" for _ in range(15)]
        address_range = range(5 * doc_id if doc_id < directories else doc_id % 5 - 2)
        addresses = [
            f"u{int(60 * rng.random() ** 2)}@mail.example" for _ in address_range
        ]
        texts.append(" ".join(words + addresses))
        for term in re.findall("[a-z0-9]+", texts[-1]):
            docs_by_term.setdefault(term, set()).add(doc_id)
        for address in addresses:
            docs_by_entity.setdefault(address, set()).add(doc_id)

    def compute_disclosure(entity_docs, term_docs):
        n_shared = len(entity_docs & term_docs)
        information = math.log(len(texts) / len(entity_docs))
        return (
            1
            + math.log(
                n_shared
                / (len(term_docs) + max(min(len(entity_docs), 3) - n_shared, 0))
            )
            / information
        )

    max_scores = (
        max(
            (
                compute_disclosure(docs, term_docs)
                for docs in docs_by_entity.values()
                if docs & term_docs
            ),
            default=0,
        )
        for term_docs in docs_by_term.values()
    )
    expected = sorted(score for score in max_scores if score >= threshold)
    actual = find_disclosing_terms(
        make_documents_df(texts), Policy(threshold)
    ).collect()
    assert expected and sorted(row.disclosure for row in actual) == pytest.approx(
        expected
    )


def test_directory_page_does_not_cause_join_explosion(monkeypatch):
    joined_dfs = []
    original_join = overlaps.join_in_tiles
    monkeypatch.setattr(
        overlaps,
        "join_in_tiles",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    addresses = [f"user{i}@mail.example" for i in range(20_000)]
    directory = " ".join(f"room{i} {address}" for i, address in enumerate(addresses))
    docs = make_documents_df(
        [directory, *(f"write to {address}" for address in addresses)]
    )
    assert find_disclosing_terms(docs).filter("evidence = 2").count() == len(addresses)
    assert sum(df.count() for df in joined_dfs) <= 5 * len(addresses)


def test_join_key_skewed_on_both_sides_is_spread_across_tasks(monkeypatch):
    monkeypatch.setattr(overlaps, "TILE_ROWS", 20)
    left_df = make_df(
        "key int, a int", [(min(n, 3), n) for n in range(200)] + [(7, 0)] * 30
    )
    right_df = make_df("key int, b int", [(min(n, 3), n) for n in range(1, 300)])
    joined_df = overlaps.join_in_tiles(left_df, right_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_keeps_rare_plain_words_and_redacts_rare_names(corpus):
    text = "Ask Bobbin, or bobbin, zed or k9, at zed@mail.example about photosynthesis in ferns"
    texts = to_value_map(
        sanitise(make_documents_df([text, "ask or", *corpus])),
        "doc_id",
        "sanitised_text",
    )
    assert texts[0] == "Ask , or ,  or , at [EMAIL] about photosynthesis in ferns"
    assert texts[33] == "once  [PHONE]"


def test_term_is_generalised_until_safe(corpus):
    broader_terms = {"zentrovir": "marsh fever drug", "marsh fever drug": "medicine"}
    policy = Policy(protected_terms=("Marsh Fever",), broader_terms=broader_terms)
    texts = to_value_map(
        sanitise(make_documents_df(corpus), policy), "doc_id", "sanitised_text"
    )
    assert texts[26].endswith(" takes medicine for [PROTECTED]")


def test_term_outside_taxonomy_is_generalised_to_word_class(corpus):
    text = "Ask Ørsted in room k9 on 4711 for zed, at zed@mail.example"
    background_texts = ["Ask in room 12 on level b2"] * 50
    policy = Policy(
        broader_terms={"quillby": "someone"}, classes=word_classes.SHAPE_CLASSES
    )
    docs = make_documents_df([text, *corpus, *background_texts])
    texts = to_value_map(sanitise(docs, policy), "doc_id", "sanitised_text")
    assert texts[0] == "Ask [NAME] in room [CODE] on [NUMBER] for , at [EMAIL]"
    assert texts[21] == "Ökonom someone was seen"


def test_disclosing_class_falls_back_to_broader_class():
    policy = Policy(classes=word_classes.SHAPE_CLASSES)
    texts = ["locker 4711 is for zed@mail.example"] * 3
    texts += ["locker is for mail example"] * 50
    for background_text, expected_prefix in (
        ("locker", "locker  is"),
        ("locker b2", "locker [CODE] is"),
    ):
        first_row = index_by_key(
            sanitise(make_documents_df([*texts, *[background_text] * 20]), policy),
            "doc_id",
        )[0]
        assert first_row.sanitised_text == f"{expected_prefix} for [EMAIL]"


@settings(max_examples=300)
@given(st.none() | st.text("aZÄé07 _\n東", max_size=8))
def test_word_classes_match_per_word_reference(text):
    words = re.findall(r"[^ _\n]+", text or "")
    expected = [
        any(word.isdigit() for word in words),
        any(character.isdigit() for word in words for character in word),
        any(word[0].isupper() for word in words),
    ]
    texts = pa.array([text], pa.string())
    assert word_classes.detect_classes(texts, word_classes.SHAPE_CLASSES).tolist() == [
        expected
    ]


def test_report_includes_base_spans_and_their_digest(spark, sample_dir):
    texts = to_value_map(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    report = index_by_key(queries.personal_data(spark, sample_dir), "doc_id")
    assert any(row.spans for row in report.values())
    for doc_id, text in texts.items():
        spans, row = reference_pii_entities(text), report[doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert not reference_pii_entities(row.sanitised_text)
