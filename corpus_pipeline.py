"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All but the last preserve their input columns. Each result is materialized
as Parquet before the next stage reads it, so losing an executor never recomputes a completed stage.
With ``--work`` the results persist after the application exits, so an interrupted run can resume.

Line deduplication runs before two stages that drop documents. Both therefore also read the original
``documents``, so that a near-duplicate cannot survive as a fragment, and a clean passage is not
lost when the only document still containing it is dropped (``depotflow.llm.last_copies``).

Texts are never truncated for length. Null and empty texts pass every filter and are packed as a
single end-of-text token. Among duplicates, the smallest ``doc_id`` keeps its text. Duplicate rows
are kept or dropped together, extra columns pass through regardless of name, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (
    decontamination,
    last_copies,
    line_dedup,
    near_dedup,
    packing,
    resuming,
    toxicity,
)
from depotflow.llm.corpus import unique_column_name, with_text
from depotflow.llm.queries import read_table
from depotflow.session import build_session
from depotflow.sources.scratch import stage

# In prose each paragraph is one line, so a duplicate line this long counts as a duplicate passage.
CHUNKING = line_dedup.ChunkingConfig(paragraph_bytes=200)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    Texts with no words are kept. If ``docs`` has no toxic training examples, nothing is dropped.
    """
    tagger = toxicity.train_tagger(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, tagger)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence; a null ``doc_id`` sorts first.

    No rows are dropped: a fully duplicated document gets an empty text. If present, ``n_chars`` is
    recomputed for modified texts, both here and in the next two stages.
    """
    count_col = unique_column_name(docs)
    deduped_df = line_dedup.remove_repeated_chunks(docs, CHUNKING, count_as=count_col)
    return with_text(deduped_df, F.when(F.col(count_col) > 0, F.col("text"))).drop(
        count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle overlap.

    Documents shortened by line deduplication are compared in both current and original form. If a
    dropped document held the only copy of a passage, it is restored to the first document it was
    removed from. Documents with no remaining lines are dropped. Rows with a null ID and texts that
    never contained words are kept.
    """
    shortened_df = last_copies.find_shortened_documents(
        docs, read_table(spark, sf_dir, "documents")
    )
    originals_df = shortened_df.selectExpr("doc_id", "uncut AS text")
    deduped_df = near_dedup.drop_near_duplicates(docs, other_versions=originals_df)
    return last_copies.restore_lost_passages(docs, deduped_df, shortened_df, CHUNKING)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    A document holding the last copy of a passage from a clean document is instead trimmed to that
    passage and rechecked. Texts with no words are kept, and an empty benchmark drops nothing.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    decontaminate = partial(decontamination.decontaminate, benchmark=benchmark_df)
    clean_df = decontaminate(docs)
    clean_originals_df = decontaminate(read_table(spark, sf_dir, "documents"))
    return clean_df.union(
        decontaminate(
            last_copies.retain_shared_passages(
                docs, clean_df, clean_originals_df, CHUNKING
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each segment, with its token IDs, to a 1,024-token sequence.

    Every row is packed, with long texts split into segments. Only ``doc_id`` is carried over.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the pipeline and write the packed segments to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="folder of the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="new Parquet folder"
    )
    parser.add_argument(
        "--work", metavar="DIR", help="keep each stage here, and resume from it"
    )
    options = parser.parse_args(argv)
    spark = build_session("depotflow corpus pipeline")
    if options.work:
        packed_df = resuming.run_stages(spark, STAGES, options.input, options.work)
        resuming.stage_report(spark, options.work).show(truncate=False)
    else:
        packed_df = run(spark, options.input)
    packed_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
