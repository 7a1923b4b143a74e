"""Map the spelling variants in a vocabulary to their most frequent forms.

Two words are *neighbours* if their edit distance is 1: one code point is inserted, deleted or
substituted. Their letter-count vectors then have an L1 distance of at most 2. For each pair of
lengths, the longer words are indexed in k-d trees of those vectors. Range searches generate
candidate pairs, which are then verified letter by letter.

A pair of lengths may have too many words for one task. A single edit changes only one half of a
word, so an oversized group is split once per half, with the other half as the blocking key. This
repeats with quarters and so on until every group is small. No pairs are lost, and even a million
anagrams, which a k-d tree cannot distinguish, are distributed across many tasks.
"""

import re
import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.corpus import attach, row_key, unique_column_name, with_text
from depotflow.llm.kd_tree import KdForest
from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import join_lookup
from depotflow.session import get_default_partition_count
from depotflow.sources.scratch import stage

# ASCII and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
# Minimum frequency ratio of a preferred form to its variant.
DOMINANCE = 5
# Groups with more words than this are split before their k-d tree is built.
TREE_WORDS = 4096

# With more distinct letters than this, rare ones share a dimension. That can only reduce distances.
_DIMENSIONS = 32
_BATCH_LETTERS = 1 << 18


def letter_runs(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of ``letters``, with A-Z lowercased.

    Texts are never truncated, and null texts produce no rows. Other columns are ignored.
    """
    return docs.select("doc_id", F.explode(_extract_letter_runs(letters)).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``.

    Length is measured in code points. Duplicate rows are all counted, and nulls are ignored.
    """
    eligible = occurrences.filter(F.length("word") >= min_length)
    word_counts = eligible.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(F.col("n") >= min_count)


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE,
    tree_words: int = TREE_WORDS,
) -> DataFrame:
    """Find the preferred ``form`` and canonical ``root`` of each ``word`` from ``count_words``.

    The form is the most frequent of the word's ``n_near`` neighbours, with ties broken by code
    point order. Its count ``form_n`` must be at least ``dominance`` times the word's count ``n``;
    otherwise ``form`` and ``form_n`` are null. The root is found by following forms transitively,
    and a word with no form is its own root. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    words = stage(count_words(occurrences, min_length, min_count), "vocabulary")
    both_directions = F.array(
        F.struct("word", "other", "other_n"),
        F.struct(
            F.col("other").alias("word"),
            F.expr("word AS other"),
            F.expr("n AS other_n"),
        ),
    )
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    neighbours = (
        near_pairs(words, tree_words)
        .select(F.inline(both_directions))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    best_count = -F.col("best.rank")
    is_dominant = best_count >= dominance * F.col("n")
    word_forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(is_dominant, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, best_count).alias("form_n"),
    )
    word_forms = stage(word_forms, "word-forms")
    with_roots = join_lookup(
        word_forms, _resolve_form_roots(word_forms), "form", "left"
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def respell(docs: DataFrame, variants: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Replace each word in ``text`` with its root in ``variants`` (see ``spelling_variants``).

    Uppercase and capitalized words keep their case, for A-Z only. All rows and other columns are
    preserved, whatever their names, and ``n_chars`` is updated if present. Null and empty texts
    are unchanged, long texts are not truncated, and duplicate rows get the same result.
    """
    roots = stage(variants.filter("root != word").select("word", "root"), "word-roots")
    word = F.explode(F.array_distinct(_extract_letter_runs(letters))).alias("word")
    corrections = (
        join_lookup(docs.select(row_key().alias("key"), word), roots, "word")
        .groupBy("key")
        .agg(F.collect_set(F.struct("word", "root")).alias("roots"))
    )

    def correct_texts(texts: pa.Array, batch_roots: pa.Array) -> list:
        pattern = re.compile(f"{letters}+")
        roots_per_doc = batch_roots.to_pylist()
        return [
            [
                doc_roots and _apply_corrections(text.as_py(), pattern, doc_roots)
                for text, doc_roots in zip(texts, roots_per_doc)
            ]
        ]

    temp_col = unique_column_name(docs)
    joined = attach(docs, corrections, temp_col)
    corrected = batches.annotate(
        joined, correct_texts, f"{temp_col} string", F.col(temp_col)["roots"]
    )
    return with_text(corrected, F.col(temp_col)).drop(temp_col)


def near_pairs(words: DataFrame, tree_words: int = TREE_WORDS) -> DataFrame:
    """Return the unique word pairs at edit distance 1 in a materialized ``count_words`` result.

    The columns are ``word``, ``n``, ``other`` and ``other_n``; ``other`` is never the shorter word.
    """

    def search_trees(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        groups = batches.groups(record_batches, "length", "group")
        for length, length_groups in groupby(groups, lambda group: group[0][0]):
            group_batches = (group_batch for _, group_batch in length_groups)
            for batch in batches.coalesce_batches(
                group_batches, _BATCH_LETTERS // length
            ):
                word_counts = batch.select(["word", "n"])
                for left, right in _near_pair_indices(batch, length):
                    yield [
                        *word_counts.take(left).columns,
                        *word_counts.take(right).columns,
                    ]

    partitioned = (
        _assign_candidate_groups(words, tree_words)
        .repartition(get_default_partition_count(words.sparkSession), "group")
        .sortWithinPartitions("length", "group")
    )
    ddl = "word string, n long, other string, other_n long"
    return batches.map_batches(partitioned, search_trees, ddl)


def _extract_letter_runs(letters: str) -> Column:
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(text, F.lit(f"{letters}+"), 0)


def _apply_corrections(text: str, pattern: re.Pattern, corrections: list[dict]) -> str:
    # Work on bytes so that case conversion only affects A-Z.
    roots = {entry["word"].encode(): entry["root"].encode() for entry in corrections}

    def replace_word(match: re.Match) -> str:
        word = match[0].encode()
        if (root := roots.get(word.lower())) is None:
            return match[0]
        if word.isupper():
            return root.upper().decode()
        return (root.capitalize() if word[:1].isupper() else root).decode()

    return pattern.sub(replace_word, text)


def _assign_candidate_groups(words: DataFrame, tree_words: int) -> DataFrame:
    """Assign each word to every candidate ``group`` that could contain one of its neighbours.

    Words in a group have ``length`` or ``length - 1`` letters, and share the prefix before
    ``first`` and the suffix from ``stop``. Both positions refer to a full-length word.
    """
    word, length, first, stop = map(F.col, ("word", "length", "first", "stop"))
    group_key = F.xxhash64(
        length, first, stop, F.left(word, first), F.right(word, length - stop)
    )
    lengths = F.explode(F.array(F.length(word), F.length(word) + 1)).alias("length")
    members = words.select("word", "n", lengths).withColumns(
        {"first": F.lit(0), "stop": length}
    )
    members, finalized = members.filter(length > 0), []

    while True:
        members = members.withColumn("group", group_key)
        sizes = members.filter(stop - first > 1).groupBy("group").count()
        large_groups = stage(
            sizes.filter(F.col("count") > tree_words).select("group"), "large-groups"
        )
        if large_groups.isEmpty():
            return union_by_name([*finalized, members])
        finalized.append(join_lookup(members, large_groups, "group", "anti"))
        middle = F.shiftright(first + stop, 1)
        halves = F.array(
            F.struct(first, middle.alias("stop")), F.struct(middle.alias("first"), stop)
        )
        to_split = join_lookup(members, large_groups, "group", "semi")
        members = stage(
            to_split.select("word", "n", "length", F.inline(halves)), "halved-groups"
        )


def _near_pair_indices(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at edit distance 1 in a batch of complete groups."""
    words = batch["word"].to_pylist()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    letters = np.full((len(words), length), -1, np.int32)
    letters[np.arange(length) < word_lengths[:, None]] = code_points
    vectors = _letter_counts(code_points, word_lengths)
    group, first, stop = (batch[name].to_numpy() for name in ("group", "first", "stop"))

    indexed_rows = np.flatnonzero(word_lengths == length)
    if not len(indexed_rows):
        return
    bounds = arrays.run_bounds(group[indexed_rows])
    forest = KdForest(vectors[indexed_rows], np.diff(bounds))
    tree_groups = group[indexed_rows[bounds[:-1]]]
    shorter_rows = np.flatnonzero((word_lengths < length) & np.isin(group, tree_groups))

    # A query word lacks one of its neighbour's letters and, unless it is shorter, has one extra.
    for query_rows, length_diff in ((indexed_rows, 0), (shorter_rows, 1)):
        tree_ids = np.searchsorted(tree_groups, group[query_rows])
        for query, point in forest.search(
            vectors[query_rows], tree_ids, 1 - length_diff, 1
        ):
            dedup_mask = (query < point) | bool(length_diff)
            left = query_rows[query[dedup_mask]]
            right = indexed_rows[point[dedup_mask]]
            for chunk in np.array_split(
                np.arange(len(left)), len(left) * length // (1 << 22) + 1
            ):
                edit_pos = _single_edit_positions(
                    letters[left[chunk]], letters[right[chunk]], length_diff
                )
                # A pair can occur in several groups; emit it only from the one covering its edit.
                matches = chunk[
                    (first[left[chunk]] <= edit_pos) & (edit_pos < stop[left[chunk]])
                ]
                if len(matches):
                    yield left[matches], right[matches]


def _letter_counts(code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
    _, letter_ids, frequencies = np.unique(
        code_points, return_inverse=True, return_counts=True
    )
    dimension = np.argsort(np.argsort(-frequencies))[letter_ids] % _DIMENSIONS
    flat_indices = arrays.parent_indices(word_lengths) * _DIMENSIONS + dimension
    counts = np.bincount(
        flat_indices, minlength=len(word_lengths) * _DIMENSIONS
    ).reshape(-1, _DIMENSIONS)
    return np.minimum(counts, np.iinfo(np.int8).max).astype(np.int8)


def _single_edit_positions(
    left: np.ndarray, right: np.ndarray, length_diff: int
) -> np.ndarray:
    """Return each pair's first mismatch position, or -1 if the pair is more than one edit apart."""
    mismatches = left != right
    edit_pos = mismatches.argmax(axis=1)
    suffix_mismatches = (
        left[:, :-1] != right[:, 1:] if length_diff else mismatches[:, 1:]
    )
    after_edit = np.arange(1, left.shape[1]) > edit_pos[:, None]
    return np.where((suffix_mismatches & after_edit).any(axis=1), -1, edit_pos)


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself maps to another form.

    Uses pointer jumping, which doubles the hops covered in each iteration. Word counts grow
    geometrically along a chain, so few iterations are needed.
    """
    edges = word_forms.filter("form IS NOT NULL")
    parents = edges.selectExpr("word AS form", "form AS root")
    pointers = stage(
        parents.join(edges.select("form").distinct(), "form"), "form-roots"
    )
    while True:
        next_hops = pointers.selectExpr("form AS root", "root AS further")
        joined = stage(join_lookup(pointers, next_hops, "root", "left"), "form-roots")
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
        pointers = joined.select("form", F.coalesce("further", "root").alias("root"))
