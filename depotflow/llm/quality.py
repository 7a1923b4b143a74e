"""Quality filtering with adaptive thresholds per language and source, in pure Spark SQL.

A fixed cutoff only suits one kind of text: German words are longer than English ones, and code has
more symbols than prose. Each text is measured once, each signal is summarized in a quantile sketch
per language and source, and the resulting thresholds are joined back to the metrics. Text is never
shuffled, and even a source that dominates the corpus reduces to a few hundred counts per task.

Thresholds are interquartile range (IQR) fences rather than fixed quantiles. A cutoff at the 99th
percentile would drop 1% of every source, however clean or noisy it is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm import quantile_sketch
from depotflow.llm.corpus import join_findings, row_key, unique_column_name
from depotflow.llm.expressions import NON_SPACE, let, index_range
from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage

# The characters that count as symbols, and the n-gram size used to detect repeated phrases.
SYMBOLS = "[#*$%&|<>]"
PHRASE_WORDS = 3

_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined by a non-negative SQL ``formula`` over ``measure_texts`` columns.

    ``low`` and ``high`` enable the lower and upper thresholds. ``least_spread`` is the minimum IQR,
    needed because the quartiles coincide when most texts share a value, as with symbols in prose.
    """

    name: str
    formula: str
    least_spread: float
    low: bool = False
    high: bool = True


SIGNALS = (
    Signal("length", "ln(n_words)", 0.25, low=True, high=False),
    Signal("word_length", "try_divide(word_chars, n_words)", 0.4, low=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    Signal("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A signal fails if it is more than ``reach`` IQRs beyond a quartile.

    A language and source pair with fewer than ``min_documents`` falls back to the quartiles of its
    language, and a language with too few falls back to those of the corpus. Quartiles tolerate up
    to 25% low-quality text. Base rules also apply, so that an entirely low-quality source cannot
    pass on its own thresholds: each text needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` percent of them in repeated phrases.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_documents: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``lang``, ``source`` and the following metrics for each row.

    ==================  ==========================================================================
    ``n_words``         words delimited by ASCII whitespace; case-sensitive
    ``word_chars``      code points in words
    ``n_symbols``       characters matching ``SYMBOLS``
    ``n_lines``         non-blank lines, split on line feeds
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words in any occurrence of a three-word phrase that appears more than once
    ==================  ==========================================================================

    Texts are never truncated, and a null or empty text yields all zeros. A missing ``lang`` or
    ``source`` column is treated as null, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_phrases(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # A generator evaluates the struct once; selecting its fields would evaluate it once per field.
    metrics = F.array(
        let(words, lambda words: let(lines, lambda lines: build_metrics(words, lines)))
    )
    return docs.select(
        row_key().alias("key"), "doc_id", *_group_key_columns(docs), F.inline(metrics)
    )


def signal_sketches(
    metrics_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal``, reusable later as ``history_df``."""
    values_df = metrics_df.select(*_GROUP_COLUMNS, F.inline(_signal_values(signals)))
    return quantile_sketch.build_sketches(
        values_df, [*_GROUP_COLUMNS, "signal"], F.col("value")
    )


def adaptive_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute thresholds per ``lang``, ``source`` and ``signal`` from stored sketches.

    ``lowest`` and ``highest`` are null when unbounded. ``basis`` records which quartiles were used:
    ``source``, ``language`` or ``corpus``. A null language or source forms its own group.
    """
    null_string = F.lit(None).cast("string")
    scopes = [
        F.struct(
            F.lit(basis).alias("basis"),
            lang.alias("lang"),
            source.alias("source"),
            "signal",
        )
        for basis, lang, source in (
            ("source", F.col("lang"), F.col("source")),
            ("language", F.col("lang"), null_string),
            ("corpus", null_string, null_string),
        )
    ]
    exploded_scopes = F.posexplode(F.array(*scopes)).alias("width", "scope")
    quartiles_df = quantile_sketch.estimate_quantiles(
        sketches_df.select(exploded_scopes, "bucket", "count"),
        ["scope"],
        {"lower": 0.25, "upper": 0.75},
    )
    is_usable = (F.col("count") >= rules.min_documents) | (
        F.col("scope.basis") == "corpus"
    )
    usable_quartiles_df = stage(quartiles_df.filter(is_usable), "quartiles")

    candidate_scopes_df = (
        sketches_df.select(*_GROUP_COLUMNS, "signal")
        .distinct()
        .select("*", exploded_scopes)
    )
    narrowest_scope_df = (
        join_lookup(candidate_scopes_df, usable_quartiles_df, "scope")
        .groupBy(*_GROUP_COLUMNS, "signal")
        .agg(
            F.min_by(F.struct("scope.basis", "lower", "upper"), "width").alias("chosen")
        )
    )
    signal_name = F.col("signal")
    q1 = F.col("chosen.lower")
    q3 = F.col("chosen.upper")

    def get_signal_setting(name: str) -> Column:
        pairs = ((signal.name, getattr(signal, name)) for signal in rules.signals)
        return F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
            signal_name
        ]

    margin = rules.reach * F.greatest(q3 - q1, get_signal_setting("least_spread"))
    return narrowest_scope_df.select(
        *_GROUP_COLUMNS,
        "signal",
        "chosen.basis",
        F.when(get_signal_setting("low"), q1 - margin).alias("lowest"),
        F.when(get_signal_setting("high"), q3 + margin).alias("highest"),
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``measure_texts`` rows with ``base_failed``, ``failed_signals`` and ``kept``.

    Thresholds are computed from all rows, including duplicates, merged with the ``signal_sketches``
    of earlier corpora in ``history_df``. A value equal to a threshold passes. A text without words
    has no signals and fails the base rules. Empty input returns no rows.
    """
    metrics_df = stage(measure_texts(docs), "text-measures")
    sketches_df = stage(signal_sketches(metrics_df, rules.signals), "signal-sketches")
    if history_df is not None:
        sketches_df = sketches_df.unionByName(history_df)

    group_key = F.struct(*_GROUP_COLUMNS).alias("group")
    limits = F.collect_list(F.struct("signal", "lowest", "highest")).alias("limits")
    thresholds_df = (
        adaptive_thresholds(sketches_df, rules).groupBy(group_key).agg(limits)
    )
    joined_df = join_lookup(
        metrics_df.select("*", group_key),
        stage(thresholds_df, "thresholds"),
        "group",
        "left",
    )

    def is_outlier(measurement: Column) -> Column:
        return F.exists(
            "limits",
            lambda limit: (limit["signal"] == measurement["signal"])
            & (
                (measurement["value"] < limit["lowest"])
                | (measurement["value"] > limit["highest"])
            ),
        )

    word_count = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    evaluated_df = joined_df.select(
        *metrics_df.columns,
        ((word_count < rules.min_words) | too_repetitive).alias("base_failed"),
        F.filter(_signal_values(rules.signals), is_outlier)["signal"].alias(
            "failed_signals"
        ),
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, with all columns unchanged."""
    key_name = unique_column_name(docs)
    rejected_df = judge_quality(docs, rules, history_df).filter("NOT kept")
    rejected_df = stage(
        rejected_df.select(F.struct("key", *_GROUP_COLUMNS).alias(key_name)).distinct(),
        "low-quality",
    )
    join_key = F.struct(row_key().alias("key"), *_group_key_columns(docs))
    return join_findings(docs, join_key, rejected_df, F.col(key_name), "anti")


def _group_key_columns(docs: DataFrame) -> list[Column]:
    columns = (
        F.col(name) if name in docs.columns else F.lit(None) for name in _GROUP_COLUMNS
    )
    return [
        column.cast("string").alias(name)
        for column, name in zip(columns, _GROUP_COLUMNS)
    ]


def _signal_values(signals: Sequence[Signal]) -> Column:
    def to_struct(signal: Signal) -> Column:
        value = F.expr(signal.formula).cast("double")
        return F.struct(F.lit(signal.name).alias("signal"), value.alias("value"))

    return F.array(*map(to_struct, signals))


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by repeated phrases.

    Phrases are first sorted as integers that pack a hash and a position. Strings are only built
    for phrases with matching hashes.
    """

    def get_phrase_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(_phrase_hash(get_phrase_words(start)), 32) + start

    def to_phrase_struct(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_phrase_words(start)).alias("phrase"),
            start.alias("first"),
        )

    starts = index_range(F.lit(0), F.size(words) - PHRASE_WORDS + 1)
    candidates = _filter_duplicate_entries(
        F.transform(starts, pack_hash_and_position),
        lambda packed: F.shiftright(packed, 32),
    )
    repeated_phrases = _filter_duplicate_entries(
        F.transform(candidates, to_phrase_struct), lambda entry: entry["phrase"]
    )
    covered_positions = F.transform(
        repeated_phrases["first"],
        lambda start: index_range(start, start + PHRASE_WORDS),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _phrase_hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose ``key`` occurs more than once. Entries must sort by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, idx: (key(entry) == key(F.get(sorted_entries, idx - 1)))
            | (key(entry) == key(F.get(sorted_entries, idx + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
