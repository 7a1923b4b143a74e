"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers,
and caller-supplied terms. Masking them is not enough, because a nearby name or handle may
re-identify one. Corpus statistics measure how much each term ``t`` discloses about entity ``c``:

    disclosure = PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Probabilities are relative document frequencies, and ``p(c, t)`` is document-level co-occurrence.
A disclosure of 1 means the term fully identifies the entity. A term that meets the threshold for
any entity is generalised or removed everywhere, including in documents without that entity.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches, word_classes
from depotflow.llm.corpus import ROW_KEY_TYPE, attach, row_key, unique_column_name
from depotflow.llm.overlaps import count_cooccurrences
from depotflow.llm.word_classes import WordClass
from depotflow.llm.words import ALPHANUMERIC, TokenizedBatch
from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage

_BITMAP_FILTER_BITS = 25
_ROUNDING_TOLERANCE = 1e-9
# A task flushes its partial counts once it holds this many terms.
_TERMS_PER_TASK = 500_000


class Span(NamedTuple):
    """A half-open range of text, in code points."""

    kind: str
    start: int
    end: int


class _EntityKind(NamedTuple):
    """An entity detector: ``pattern`` captures the ``entity`` group and ``valid`` validates it.

    ``hint`` is a vectorised prefilter regex that must match every text containing such an entity.
    """

    name: str
    hint: str
    pattern: re.Pattern
    valid: Callable[[str], bool] = bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_products = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in luhn_products) % 10 == 0


# The first two patterns consume a long run of letters or digits in one step. Naive patterns
# would retry the match from every character in the run.
_ENTITY_KINDS = (
    _EntityKind(
        "email",
        "@",
        re.compile(
            r"(?P<entity>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
    ),
    _EntityKind(
        "ip",
        r"[0-9]\.[0-9]",
        re.compile(r"(?P<entity>[0-9]++(\.[0-9]+){3})|[0-9]+"),
        _is_ip_address,
    ),
    _EntityKind(
        "card",
        "[0-9]([ -]?[0-9]){11}",
        re.compile("(?P<entity>[0-9]([ -]?[0-9])++)"),
        _is_card_number,
    ),
    _EntityKind(
        "phone",
        r"\+[0-9]",
        re.compile(r"(?P<entity>\+[0-9][ ().0-9-]+[0-9])"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)
BASE_KINDS = tuple(kind.name for kind in _ENTITY_KINDS)


@dataclass(frozen=True)
class Policy:
    """Configuration for protected entities and disclosure thresholds.

    Every entity is scored, however rare. A term's estimate is smoothed if it co-occurs with the
    entity in fewer than ``min_documents`` documents while the entity appears in more: each missing
    co-occurrence counts as an extra document containing only the term. A word found only in an
    entity's single document therefore discloses it. Counts cannot distinguish such a word from a
    name, but spelling can. With ``spare_plain_words``, a term with fewer than ``min_documents``
    co-occurrences is kept in texts where it appears only in lower-case letters and never as part
    of an entity.

    ``protected_terms`` are additional entities, matched case-insensitively. ``broader_terms`` maps
    a lower-case term to a more general one; a disclosing term is replaced by its nearest safe
    ancestor. The fallback is the label of its first safe class in ``classes``, such as
    ``word_classes.SHAPE_CLASSES``; otherwise the term is removed. Classes are counted and scored
    like terms, so "[NUMBER]" is also unsafe if only one entity's documents contain numbers.
    """

    threshold: float = 0.98
    min_documents: int = 3
    spare_plain_words: bool = True
    protected_terms: tuple[str, ...] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    classes: Sequence[WordClass] = ()

    def entities(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Map the index of each text with entities to its spans, ordered by start and then kind."""
        spans_by_row = {}
        for kind in self._kinds():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, kind.hint)
            ).to_pylist():
                for match in kind.pattern.finditer(texts[row].as_py()):
                    if match["entity"] and kind.valid(match["entity"]):
                        spans_by_row.setdefault(row, []).append(
                            Span(kind.name, *match.span())
                        )
        return {row: _sort_by_start(spans) for row, spans in spans_by_row.items()}

    def _kinds(self) -> tuple[_EntityKind, ...]:
        if not self.protected_terms:
            return _ENTITY_KINDS
        terms_regex = "|".join(
            map(re.escape, sorted(self.protected_terms, key=len, reverse=True))
        )
        whole_word_pattern = re.compile(rf"(?i)(?<!\w)(?P<entity>{terms_regex})(?!\w)")
        return *_ENTITY_KINDS, _EntityKind(
            "protected", f"(?i){terms_regex}", whole_word_pattern
        )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add or replace the ``pii_spans`` and ``sanitised_text`` columns.

    Each span has a ``kind`` (``term`` for a disclosing term) and ``start`` and ``end`` offsets in
    code points. Entities are replaced by a placeholder for their kind, such as ``[EMAIL]``, and
    overlapping entities share one placeholder. Null text stays null, null and empty texts have no
    spans, and long texts are scanned in full. Every row is returned and counts as a document,
    including duplicates and rows without a ``doc_id``.
    """
    terms = find_disclosing_terms(docs, policy)
    substitutes = _safe_substitutes(terms, policy)
    classes = _safe_classes(terms, policy)

    def redact_batch(texts: pa.Array, term_spans: pa.Array) -> list:
        spans_by_row = policy.entities(texts)
        for row in pc.indices_nonzero(term_spans.is_valid()).to_pylist():
            term_matches = term_spans[row].as_py()
            spans_by_row[row] = _merge_entity_and_term_spans(
                texts[row].as_py(), spans_by_row.get(row, []), term_matches, policy
            )
        originals = {row: texts[row].as_py() for row in spans_by_row}
        words = [
            originals[row][span.start : span.end]
            for row in spans_by_row
            for span in spans_by_row[row]
        ]
        labels = word_classes.label_words(words, classes)
        replacements = {
            word: substitutes.get(word.lower(), labels.get(word, "")) for word in words
        }
        redacted = [None] * len(texts)
        for row, spans in spans_by_row.items():
            redacted[row] = _redact_text(originals[row], spans, replacements)
        return [[spans_by_row.get(row, []) for row in range(len(texts))], redacted]

    spans_column = unique_column_name(docs)
    docs_with_spans = attach(docs, _find_term_spans(docs, terms), spans_column)
    schema = "pii_spans array<struct<kind: string, start: long, end: long>>, sanitised_text string"
    result = batches.annotate(
        docs_with_spans, redact_batch, schema, F.col(spans_column)["spans"]
    ).drop(spans_column)
    return result.withColumn("sanitised_text", F.coalesce("sanitised_text", "text"))


def find_disclosing_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each hashed ``term`` that meets the threshold, with its maximum ``disclosure``.

    ``evidence`` is the term's highest document co-occurrence count with an entity it discloses.
    """
    texts = docs.select("text")
    mentions = stage(_extract_mentions(texts, policy), "mentions")
    doc_count = F.lit(float(texts.count()))
    terms = mentions.select("document", F.explode("terms").alias("term"))
    candidates = stage(
        _find_candidate_terms(texts, terms, doc_count, policy), "candidate-terms"
    )

    def score_disclosure(cooccurrences: Column) -> Column:
        cooccurrences = F.least(cooccurrences, F.col("with_entity"))
        min_support = F.least("with_entity", F.lit(policy.min_documents))
        p_entity_given_term = cooccurrences / (
            F.col("with_term") + F.greatest(min_support - cooccurrences, F.lit(0))
        )
        return _disclosure_score(
            p_entity_given_term, F.log(doc_count / F.col("with_entity"))
        )

    # Terms of one kind occur in the same documents and score equally, so score one representative.
    representatives = candidates.groupBy("kind", "with_term", "needed").agg(
        F.min("term").alias("term")
    )
    pairs = count_cooccurrences(
        stage(
            join_lookup(terms, stage(representatives, "term-kinds"), "term"),
            "term-mentions",
        ),
        stage(_distinct_entities(mentions), "entity-mentions"),
        lambda cooccurrences: score_disclosure(cooccurrences) >= policy.threshold,
    )
    kind_scores = pairs.groupBy("kind").agg(
        F.max(score_disclosure(F.col("with_both"))).alias("disclosure"),
        F.max("with_both").alias("evidence"),
    )
    disclosing = join_lookup(candidates, stage(kind_scores, "disclosing-kinds"), "kind")
    return stage(
        disclosing.select("term", "disclosure", "evidence"), "disclosing-terms"
    )


def _disclosure_score(
    p_entity_given_term: Column, information_content: Column
) -> Column:
    """Compute PMI / IC from p(entity | term) and the entity's information content."""
    return F.try_divide(
        information_content + F.log(p_entity_given_term), information_content
    )


def _find_candidate_terms(
    texts: DataFrame, terms: DataFrame, doc_count: Column, policy: Policy
) -> DataFrame:
    """Return each ``term`` that could meet the threshold, with its ``kind`` and document frequency.

    Even the most informative entity must appear in a minimum fraction of a term's documents. Common
    words co-occur with entities in fewer than ``needed`` documents and are pruned before pairing.
    """
    term_stats = terms.groupBy("term").agg(
        F.count("*").alias("with_any"),
        F.bit_xor(F.xxhash64("document")).alias("digest"),
    )
    term_stats = stage(term_stats, "terms")
    min_fraction = F.pow(doc_count, policy.threshold - 1) * (1 - _ROUNDING_TOLERANCE)
    frequencies = _document_frequencies(
        texts, _broadcast_bitmap_filter(term_stats), policy.classes
    )
    term_counts = term_stats.join(frequencies, "term").select(
        "term",
        "with_term",
        F.xxhash64("with_term", "with_any", "digest").alias("kind"),
        "with_any",
        F.ceil(min_fraction * F.col("with_term")).alias("needed"),
    )
    return term_counts.filter("with_any >= needed").drop("with_any")


def _distinct_entities(mentions: DataFrame) -> DataFrame:
    """Return ``document`` and ``entity`` pairs with the entity's document count, ``with_entity``.

    Entities that occur in the same documents score equally, so only one representative is kept.
    A long list of addresses then costs no more than a single address.
    """
    occurrences = mentions.select("document", F.explode("entities").alias("entity"))
    entities = (
        occurrences.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.bit_xor(F.xxhash64("document")).alias("digest"),
        )
        .groupBy("with_entity", "digest")
        .agg(F.min("entity").alias("entity"))
    )
    return join_lookup(
        occurrences, stage(entities.drop("digest"), "entities"), "entity"
    )


def _extract_mentions(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return a ``document`` id and distinct ``entities`` and ``terms`` per text with entities.

    Entities and terms are hashed to keep personal data out of intermediate files.
    """

    def find_mentions(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches.slice_batches(record_batches):
            if spans_by_row := policy.entities(batch["text"]):
                yield _extract_entity_contexts(
                    batch["text"].take(list(spans_by_row)),
                    spans_by_row.values(),
                    policy.classes,
                )

    schema = "entities array<string>, terms array<long>"
    return batches.map_batches(texts, find_mentions, schema).select(
        F.monotonically_increasing_id().alias("document"),
        F.transform("entities", lambda entity: F.xxhash64(entity)).alias("entities"),
        "terms",
    )


def _extract_entity_contexts(
    texts: pa.Array, entities: Iterable[list[Span]], classes: Sequence[WordClass]
) -> list:
    def normalise_entity(kind: str, value: str) -> str:
        return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"

    entity_keys = [
        sorted({normalise_entity(kind, text[start:end]) for kind, start, end in spans})
        for text, spans in zip(texts.to_pylist(), entities)
    ]
    tokens = TokenizedBatch(texts, ALPHANUMERIC)
    distinct_indices = np.sort(
        arrays.distinct_indices_per_row(tokens.hashes, tokens.text_of)
    )
    class_rows, class_indices = np.nonzero(word_classes.detect_classes(texts, classes))
    class_terms = np.array([word_class.term for word_class in classes], np.int64)
    terms = np.concatenate(
        [tokens.hashes[distinct_indices].view(np.int64), class_terms[class_indices]]
    )
    row_indices = np.concatenate([tokens.text_of[distinct_indices], class_rows])
    counts = np.bincount(row_indices, minlength=len(texts))
    return [
        entity_keys,
        batches.to_list_array(terms[np.argsort(row_indices, kind="stable")], counts),
    ]


def _broadcast_bitmap_filter(terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size ``term`` bitmap filter. A later exact join removes false positives."""
    bit_index = F.shiftrightunsigned("term", 64 - _BITMAP_FILTER_BITS)
    bitmasks = terms.groupBy(F.shiftright(bit_index, 6).alias("word")).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
        ).alias("bits")
    )
    mask_table = bitmasks.toArrow()
    bitmap = np.zeros(1 << (_BITMAP_FILTER_BITS - 6), "<i8")
    bitmap[mask_table["word"].to_numpy()] = mask_table["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _apply_bitmap_filter(
    tokens: TokenizedBatch, bitmap_filter: Broadcast
) -> np.ndarray:
    bit_index = (tokens.hashes >> np.uint64(64 - _BITMAP_FILTER_BITS)).view(np.int64)
    return np.flatnonzero(bitmap_filter.value[bit_index >> 3] >> (bit_index & 7) & 1)


def _document_frequencies(
    texts: DataFrame, bitmap_filter: Broadcast, classes: Sequence[WordClass]
) -> DataFrame:
    def count_terms(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        doc_counts = Counter()
        for batch in batches.slice_batches(record_batches):
            tokens = TokenizedBatch(batch["text"], ALPHANUMERIC)
            candidates = _apply_bitmap_filter(tokens, bitmap_filter)
            distinct_indices = candidates[
                arrays.distinct_indices_per_row(
                    tokens.hashes[candidates], tokens.text_of[candidates]
                )
            ]
            terms, counts = np.unique(
                tokens.hashes[distinct_indices].view(np.int64), return_counts=True
            )
            doc_counts.update(dict(zip(terms.tolist(), counts.tolist())))
            class_counts = (
                word_classes.detect_classes(batch["text"], classes).sum(axis=0).tolist()
            )
            doc_counts.update(
                {
                    word_class.term: count
                    for word_class, count in zip(classes, class_counts)
                }
            )
            if len(doc_counts) >= _TERMS_PER_TASK:
                yield [list(doc_counts), list(doc_counts.values())]
                doc_counts.clear()
        yield [list(doc_counts), list(doc_counts.values())]

    counts = batches.map_batches(texts, count_terms, "term long, documents long")
    return counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``spans`` of the given terms for each document ``key``."""
    bitmap_filter = _broadcast_bitmap_filter(terms)

    def locate_terms(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches.slice_batches(record_batches):
            tokens = TokenizedBatch(batch["text"], ALPHANUMERIC)
            candidates = _apply_bitmap_filter(tokens, bitmap_filter)
            keys = batch["key"].take(tokens.text_of[candidates])
            hashes = tokens.hashes[candidates]
            yield [
                keys,
                hashes.view(np.int64),
                *tokens.code_points(candidates, candidates),
            ]

    schema = f"key {ROW_KEY_TYPE}, term long, start long, end long"
    candidate_spans = batches.map_batches(
        docs.select(row_key().alias("key"), "text"), locate_terms, schema
    )
    matched_spans = join_lookup(
        stage(candidate_spans, "term-places"), terms.select("term", "evidence"), "term"
    )
    spans = F.collect_set(F.struct("start", "end", "evidence"))
    return matched_spans.groupBy("key").agg(spans.alias("spans"))


def _safe_substitutes(terms: DataFrame, policy: Policy) -> dict[str, str]:
    """Map each taxonomy term to its nearest non-disclosing ancestor, if it has one."""
    broader_terms = sorted(set(policy.broader_terms.values()))
    if not broader_terms:
        return {}
    tokens = TokenizedBatch(pa.array(broader_terms), ALPHANUMERIC)
    token_table = pa.table(
        {"term": tokens.hashes.view(np.int64), "number": tokens.text_of}
    )
    disclosing = terms.join(
        F.broadcast(terms.sparkSession.createDataFrame(token_table)), "term"
    )
    unsafe = {broader_terms[row.number] for row in disclosing.collect()}
    unsafe |= {
        broader_terms[index] for index in policy.entities(pa.array(broader_terms))
    }

    substitutes = {}
    for term, candidate in policy.broader_terms.items():
        visited = set()
        while candidate in unsafe and candidate not in visited:
            visited.add(candidate)
            candidate = policy.broader_terms.get(candidate.lower())
        if candidate is not None and candidate not in unsafe:
            substitutes[term] = candidate
    return substitutes


def _safe_classes(terms: DataFrame, policy: Policy) -> list[WordClass]:
    """Return the policy's word classes that are not among the disclosing ``terms``."""
    disclosing = terms.filter(
        F.col("term").isin([word_class.term for word_class in policy.classes])
    )
    unsafe = {row.term for row in disclosing.collect()}
    return [
        word_class for word_class in policy.classes if word_class.term not in unsafe
    ]


def _sort_by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span.start)


def _merge_entity_and_term_spans(
    text: str, entities: list[Span], term_matches: list[dict], policy: Policy
) -> list[Span]:
    """Merge entity and term spans, dropping terms nested in an entity or exempted by the policy."""
    evidence = {
        Span("term", match["start"], match["end"]): match["evidence"]
        for match in term_matches
    }
    spans = list(_drop_nested_terms(_sort_by_start([*entities, *evidence])))
    if not policy.spare_plain_words:
        return spans
    words = {span: text[span.start : span.end] for span in evidence}
    top_level_spans = set(spans)
    words_to_redact = {
        word.lower()
        for span, word in words.items()
        if evidence[span] >= policy.min_documents
        or span not in top_level_spans
        or not (word.islower() and re.fullmatch(r"\D+", word))
    }
    return [
        span
        for span in spans
        if span.kind != "term" or words[span].lower() in words_to_redact
    ]


def _drop_nested_terms(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.kind != "term" or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_text(text: str, spans: list[Span], replacements: dict[str, str]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            replacement = (
                replacements[text[start:end]] if kind == "term" else f"[{kind.upper()}]"
            )
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
