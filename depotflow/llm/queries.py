"""Queries that run each operator on a folder of tables with production settings.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations``. The results are audit reports: they replace bulky token ids with checksums and
flag the documents held out from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (
    decontamination,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    prefix_trie,
    quality,
    sanitisation,
    search,
    spelling,
    token_files,
    toxicity,
    word_classes,
)
from depotflow.sources import files, scratch


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the labels and return each document's toxicity score and toxic spans."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    tagger = toxicity.train_tagger(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return toxicity.tag_toxicity(docs, tagger).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("toxic_spans"), "start", "end").alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the 1,024-token training sequences."""
    pieces_df = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        _ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    output_path = scratch.new_scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), output_path)
    files.delete_on_exit(spark, output_path)
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select("doc_id", "start", "n_tokens", _ids_checksum())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=5)
    output_path = scratch.new_scratch_path(spark, "language-model")
    model = language_model.train_language_model(
        docs.filter(~is_held_out), output_path, packed=True
    )
    files.delete_on_exit(spark, output_path)
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII, the terms that disclose it, and the sanitised text."""
    policy = sanitisation.Policy(classes=word_classes.SHAPE_CLASSES)
    sanitised_df = sanitisation.sanitise(read_table(spark, folder, "documents"), policy)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    kinds = sanitisation.BASE_KINDS
    fields = ("kind", "start", "end")
    return sanitised_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(filter_spans(*kinds), *fields), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans"), *fields).alias("spans"),
        "sanitised_text",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors_df = search.quantise(read_table(spark, folder, "embeddings"))
    return search.top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, skip_own_id=True
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents that share 80% of their two-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=2)
    return near_dedup.near_duplicate_groups(
        read_table(spark, folder, "documents"), config
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained on 75% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    network = language_id.train_language_network(docs.filter(~is_held_out))
    return language_id.identify_language(docs, network).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix and the amount of text saved by sharing it."""
    trie = prefix_trie.build_trie(read_table(spark, folder, "conversations"))
    return prefix_trie.nodes_with_ending_digests(trie)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each frequent word to the much more frequent word it is a misspelling of."""
    return spelling.spelling_variants(
        spelling.letter_runs(read_table(spark, folder, "documents"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether they pass for its language and source."""
    return quality.judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes to ``fold``, where ``of`` is the number of folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted_spans, ",")


def _ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
