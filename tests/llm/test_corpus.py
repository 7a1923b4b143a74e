"""Tests for joining findings to documents without shuffling the text of unmatched documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotflow.llm import corpus
from depotflow.llm.near_dedup import drop_near_duplicates
from tests.support import make_df

COLLIDING_SCHEMA = "doc_id int, text string, `a.b` int, key int, bits int, _work0 int"


def add_extra_columns(rows):
    return [(*row, 1, 2, 3, 4) for row in rows]


@pytest.mark.parametrize("sieve_bits", [corpus.SIEVE_BITS, 64, 1])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_join_findings_matches_plain_join_for_any_bitmap_size(
    as_if_large, monkeypatch, how, sieve_bits
):
    monkeypatch.setattr(corpus, "SIEVE_BITS", sieve_bits)
    rows = add_extra_columns((n, "text") for n in [*range(-50, 150), 0, 1, None])
    finding_keys = range(-70, 100, 7)
    findings_df = make_df("found bigint", [(n,) for n in [*finding_keys, None]])
    join_key = F.col("doc_id").cast("long")
    joined_df = corpus.join_findings(
        make_df(COLLIDING_SCHEMA, rows), join_key, findings_df, F.col("found"), how
    )

    matched = [(*row, row[0]) for row in rows if row[0] in finding_keys]
    unmatched = [row for row in rows if row[0] not in finding_keys]
    expected = {
        "inner": matched,
        "left": matched + [(*r, None) for r in unmatched],
        "anti": unmatched,
    }
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected[how])


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 25).toDF("key")
    candidates_df, _ = corpus._split_by_bitmap_filter(
        spark.range(50_000), F.col("id"), keys_df
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 50_000, 25)) and len(candidate_ids) < 2010


def test_drops_near_duplicates_when_too_large_to_broadcast(as_if_large):
    rows = add_extra_columns(
        [(1, "a b c"), (3, "d e f"), (None, "a b c"), (4, None), (2, "A  b c")]
    )
    deduplicated_df = drop_near_duplicates(make_df(COLLIDING_SCHEMA, rows))
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(rows[:-1])
