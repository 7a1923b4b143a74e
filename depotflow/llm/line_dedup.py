"""Line-level deduplication with content-defined chunking, using only built-in Spark SQL functions.

1. Split each text into chunks at the local minima of a rolling hash over its line hashes. A
   boundary depends only on nearby lines, so a passage is split the same way wherever it appears.
2. Count chunks across the corpus by fingerprint.
3. Match each repeated chunk to its first occurrence and extend the match in both directions over
   equal lines. This recovers the ends of a passage, where chunks also include surrounding text.
4. Merge contiguous matches into runs, and apply the length thresholds to each whole run.
5. Verify each run byte for byte against its source lines. No other text is shuffled.

All steps skip blank lines, and line numbers refer to non-blank lines only.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import attach, join_findings, row_key, unique_column_name
from depotflow.llm.expressions import NON_SPACE, between, let, index_range
from depotflow.operators.combine import union_by_name
from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage

_RUN_COLUMNS = ["key", "source", "shift", "first", "stop"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters and thresholds for removing repeated runs of lines.

    The rolling hash covers ``window`` lines. Boundaries fall only at its local minima, and never
    near either end of the text. A segment shorter than ``min_lines`` is therefore merged into an
    adjacent chunk, except among identical lines. Matches are extended by up to ``reach`` lines in
    each direction; a longer repeated passage almost always contains another chunk.

    A run is removed if it has at least ``min_lines`` lines and ``min_bytes`` bytes, excluding
    indentation. This preserves short repeats such as closing braces or a "Yes" above a "No". A
    duplicate of a whole text is removed regardless of length. Otherwise, a single line is removed
    only if ``paragraph_bytes`` is set and the line has at least that many bytes.

    Runs of two or three lines rarely contain a whole chunk. To detect them, any line of at least
    ``long_line_bytes`` also seeds a match. Set it to ``None`` to disable this.
    """

    window: int = 2
    min_lines: int = 2
    min_bytes: int = 40
    long_line_bytes: int | None = 20
    paragraph_bytes: int | None = None
    reach: int = 10


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    keep_first: bool = True,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove repeated runs from ``text`` and add the number of removed lines as ``count_as``.

    The first occurrence, ordered by ``doc_id`` (nulls first) and then position, is kept unless
    ``keep_first`` is false. Repeats within a document are also removed. Lines are split on line
    feeds, and blank lines inside a run are removed with it. Long texts are not truncated.

    All rows and other columns are preserved, except that an existing ``count_as`` column is
    overwritten. Null and blank texts are unchanged, and a text left with only blank lines becomes
    empty. Rows with the same ``doc_id`` and ``text`` are treated as one document rather than as
    duplicates, and get the same result.
    """
    outlines = stage(line_outlines(docs), "line-outlines")
    matches = _extend_matches(
        stage(_find_repeated_seeds(outlines, chunking), "repeated-seeds")
    )
    runs = _verify_runs(
        stage(_merge_matches_into_runs(matches, outlines, chunking), "repeated-runs"),
        docs,
    )
    runs_to_remove = runs.select("key", "first", "stop")
    if not keep_first:
        runs_to_remove = runs_to_remove.union(
            runs.selectExpr("source", "first - shift", "stop - shift")
        )
    removals = runs_to_remove.groupBy("key").agg(
        F.collect_set(F.struct("first", "stop")).alias("runs")
    )

    temp_name = unique_column_name(docs, count_as)
    temp_col = F.col(temp_name)
    docs_with_runs = attach(docs, removals, temp_name)
    # Use a generator so the struct is evaluated once rather than once per selected field.
    cleaned = F.when(temp_col.isNotNull(), _remove_runs(temp_col["runs"]))
    updates = {
        "text": F.coalesce(temp_col["text"], F.col("text")),
        count_as: F.coalesce(temp_col["removed"], F.lit(0)).cast("long"),
    }
    return (
        docs_with_runs.withColumn(temp_name, F.explode(F.array(cleaned)))
        .withColumns(updates)
        .drop(temp_name)
    )


def line_outlines(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` with the ``hashes`` and ``sizes`` of its non-blank lines."""

    def build_outline(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: _line_hash(line))
        return F.struct(
            hashes.alias("hashes"), F.transform(lines, line_size).alias("sizes")
        )

    return docs.select(
        row_key().alias("key"),
        F.inline(F.array(let(_non_blank_lines(), build_outline))),
    )


def line_chunks(
    outlines: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each match seed's ``key``, line range (``first`` to ``stop``) and ``fingerprint``.

    A seed's ``kind`` is ``chunk``, ``line`` or ``text`` (a whole document).
    """
    line_count = F.size("hashes")

    def build_seed(kind: str, first: Column, stop: Column) -> Column:
        span = F.struct(
            F.lit(kind).alias("kind"), first.alias("first"), stop.alias("stop")
        )
        return span.withField("fingerprint", _fingerprint(span))

    def build_chunk_seeds(boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, 0)
        stops = F.array_append(boundaries, line_count)
        return F.zip_with(
            starts, stops, lambda first, stop: build_seed("chunk", first, stop)
        )

    seeds = [
        let(_chunk_boundaries(chunking), build_chunk_seeds),
        F.array(build_seed("text", F.lit(0), line_count)),
    ]
    if thresholds := {chunking.long_line_bytes, chunking.paragraph_bytes} - {None}:
        long_lines = F.filter(
            index_range(F.lit(0), line_count),
            lambda line: F.col("sizes")[line] >= min(thresholds),
        )
        seeds.append(
            F.transform(long_lines, lambda line: build_seed("line", line, line + 1))
        )
    return outlines.filter(line_count > 0).select("key", F.inline(F.concat(*seeds)))


def line_size(line: Column) -> Column:
    """Return a line's length in bytes, excluding leading and trailing whitespace."""
    return F.octet_length(F.btrim(line, F.lit(" \t\r")))


def non_blank_line_indices(lines: Column) -> Column:
    """Return the indices of the non-blank entries in ``lines``."""
    return F.filter(
        index_range(F.lit(0), F.size(lines)),
        lambda index: lines[index].rlike(NON_SPACE),
    )


def _chunk_boundaries(chunking: ChunkingConfig) -> Column:
    """Return the line indices at which each chunk after the first starts."""
    hashes = F.col("hashes")
    min_lines = chunking.min_lines

    def rolling_hash(current_hash: Column, line: Column) -> Column:
        """Compute a cyclic polynomial hash, rotating each line hash by its distance from ``line``."""
        lags = range(1, chunking.window)
        lagged_hashes = (
            _rotate_left(F.coalesce(F.get(hashes, line - lag), F.lit(0)), lag)
            for lag in lags
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, current_hash)

    def find_local_minima(rolling: Column) -> Column:
        return F.filter(
            index_range(F.lit(min_lines), F.size(hashes) - min_lines + 1),
            lambda index: rolling[index]
            == F.array_min(between(rolling, index - min_lines + 1, index + min_lines)),
        )

    return let(F.transform(hashes, rolling_hash), find_local_minima)


def _find_repeated_seeds(outlines: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return seeds that occur more than once, with the line hashes ``before`` and ``after`` them."""
    seeds = line_chunks(outlines, chunking)
    repeated = (
        seeds.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    spans_by_doc = (
        join_lookup(seeds, stage(repeated, "repeated-chunks"), "fingerprint", "semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("kind", "first", "stop")).alias("places"))
    )

    def add_context(span: Column) -> Column:
        first = span["first"]
        stop = span["stop"]
        hashes = F.col("hashes")
        before = between(hashes, F.greatest(first - chunking.reach, F.lit(0)), first)
        return (
            span.withField("fingerprint", _fingerprint(span))
            .withField("before", F.reverse(before))
            .withField("after", between(hashes, stop, stop + chunking.reach))
        )

    candidates = spans_by_doc.join(outlines.distinct(), "key")
    return candidates.select("key", F.inline(F.transform("places", add_context)))


def _extend_matches(seeds: DataFrame) -> DataFrame:
    """Match each seed to its first occurrence and extend the match in both directions.

    Lines ``first`` to ``stop`` of ``key`` have the same hashes as those ``shift`` lines earlier in
    ``source``.
    """
    first_occurrence = F.min(F.struct("key", "first", "before", "after")).alias(
        "origin"
    )
    origins = stage(seeds.groupBy("fingerprint").agg(first_occurrence), "chunk-origins")

    def count_matching_lines(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"origin.{side}",
            lambda seed_hash, origin_hash: seed_hash.eqNullSafe(origin_hash),
        )
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    return (
        join_lookup(seeds, origins, "fingerprint")
        .filter("key != origin.key OR first != origin.first")
        .select(
            "key",
            F.col("origin.key").alias("source"),
            (F.col("first") - F.col("origin.first")).alias("shift"),
            (F.col("first") - count_matching_lines("before")).alias("first"),
            (F.col("stop") + count_matching_lines("after")).alias("stop"),
            (F.col("kind") == "text").alias("is_copy"),
        )
    )


def _merge_matches_into_runs(
    matches: DataFrame, outlines: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Merge matches that are adjacent or overlap in both documents, and return the removable runs."""
    alignment_window = Window.partitionBy("key", "source", "shift").orderBy(
        "first", "stop"
    )
    prev_max_stop = F.max("stop").over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        matches.repartition("key")
        .withColumn("after_gap", F.col("first") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(alignment_window))
        .groupBy("key", "source", "shift", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("stop").alias("stop"),
            F.bool_or("is_copy").alias("is_copy"),
        )
    )
    sizes = between(F.col("sizes"), F.col("first"), F.col("stop"))
    run_bytes = F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x)
    should_remove = F.col("is_copy") | (F.size(sizes) >= chunking.min_lines) & (
        run_bytes >= chunking.min_bytes
    )
    if chunking.paragraph_bytes is not None:
        should_remove |= F.array_max(sizes) >= chunking.paragraph_bytes
    return (
        runs.join(outlines.select("key", "sizes").distinct(), "key")
        .filter(should_remove)
        .select(_RUN_COLUMNS)
    )


def _verify_runs(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the runs in which every line matches its source line byte for byte.

    A source line and its duplicates are grouped by a hash of the source position. Identical lines
    are deduplicated map-side, so a line shared by millions of documents is shuffled once per task.
    """
    runs = runs.withColumn(
        "place", _line_position_base(F.col("source")) - F.col("shift")
    )
    repeats = runs.select("key", F.struct("first", "stop", "place").alias("run"))
    # Runs with the same source document can overlap arbitrarily, so list source lines individually.
    source_lines = F.explode(
        index_range(F.expr("first - shift"), F.expr("stop - shift"))
    )
    originals = runs.select(F.col("source").alias("key"), source_lines.alias("line"))
    lines_to_compare = (
        union_by_name([repeats, originals])
        .groupBy("key")
        .agg(
            F.collect_list("run").alias("repeats"),
            F.collect_set("line").alias("originals"),
        )
    )
    texts = join_findings(
        docs.select("doc_id", "text"),
        row_key(),
        stage(lines_to_compare, "lines-to-compare"),
        F.col("key"),
    )

    def extract_contents(lines: Column) -> Column:
        def build_entries(indices: Column, base_position: Column) -> Column:
            def build_entry(line: Column) -> Column:
                content = lines[line].cast("binary").alias("content")
                return F.struct((base_position + line).alias("original"), content)

            return F.transform(indices, build_entry)

        repeat_entries = F.transform(
            "repeats",
            lambda run: build_entries(
                index_range(run["first"], run["stop"]), run["place"]
            ),
        )
        source_entries = build_entries(
            F.col("originals"), _line_position_base(F.col("key"))
        )
        return F.concat(F.flatten(repeat_entries), source_entries)

    line_variants = texts.select(
        F.inline(let(_non_blank_lines(), extract_contents))
    ).distinct()
    mismatches = (
        line_variants.groupBy("original").count().filter("count > 1").select("original")
    )
    mismatches = stage(mismatches, "unequal-lines")
    if mismatches.isEmpty():
        return runs
    run_lines = runs.selectExpr(
        "*", "explode(sequence(place + first, place + stop - 1)) AS original"
    )
    return runs.join(
        join_lookup(run_lines, mismatches, "original", "semi"), _RUN_COLUMNS, "anti"
    )


def _line_position_base(key: Column) -> Column:
    """Hash a document key, leaving headroom to add a line index without overflow."""
    return F.shiftright(F.xxhash64(key), 1)


def _remove_runs(runs: Column) -> Column:
    """Return a struct of the remaining ``text`` and the number of lines ``removed``."""

    def remove_from_lines(lines: Column) -> Column:
        def get_remaining_lines(non_blank_indices: Column) -> Column:
            spans = F.transform(
                runs,
                lambda run: F.sequence(
                    non_blank_indices[run["first"]], non_blank_indices[run["stop"] - 1]
                ),
            )
            remaining_indices = F.array_except(
                index_range(F.lit(0), F.size(lines)), F.flatten(spans)
            )
            return F.transform(remaining_indices, lambda index: lines[index])

        def build_result(remaining: Column) -> Column:
            remaining = F.when(
                F.exists(remaining, lambda line: line.rlike(NON_SPACE)), remaining
            )
            removed_count = F.size(lines) - F.coalesce(
                F.array_size(remaining), F.lit(0)
            )
            return F.struct(
                F.concat_ws("\n", remaining).alias("text"),
                removed_count.alias("removed"),
            )

        return let(
            let(non_blank_line_indices(lines), get_remaining_lines), build_result
        )

    return let(F.split("text", "\n"), remove_from_lines)


def _non_blank_lines() -> Column:
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return F.filter(lines, lambda line: line.rlike(NON_SPACE))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _fingerprint(span: Column) -> Column:
    line_hashes = between(F.col("hashes"), span["first"], span["stop"])
    return F.xxhash64(span["kind"] == "text", line_hashes)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
