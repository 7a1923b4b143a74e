"""Run corpus stages with checkpoints so that a later application can resume an interrupted run.

Each stage attempt writes to its own directory, which a journal entry then commits as the stage's
output. Nothing in the work directory is overwritten or deleted, and partial output is never read.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.queries import read_table
from depotflow.sources import files

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply ``stages`` to ``documents``, checkpoint each in ``work_dir`` and return the last output.

    A completed stage is skipped if the input files, its name and the names of all preceding stages
    are unchanged. When a stage's settings change, rename it or use a new work directory.
    """
    journal = _journal(spark, work_dir)
    fingerprint = _input_fingerprint(spark, data_dir)
    checkpoints = (
        journal.state["stages"] if journal.state.get("input") == fingerprint else []
    )
    matching_prefix = takewhile(
        lambda pair: pair[0]["stage"] == pair[1][0], zip(checkpoints, stages)
    )
    completed = [entry for entry, _ in matching_prefix]

    def read_latest_output() -> DataFrame:
        if not completed:
            return read_table(spark, data_dir, "documents")
        return spark.read.parquet(files.join_path(work_dir, completed[-1]["folder"]))

    for name, transform in stages[len(completed) :]:
        folder = f"{name}-{uuid.uuid4().hex}"
        metrics = _write_with_metrics(
            transform(spark, read_latest_output(), data_dir),
            files.join_path(work_dir, folder),
        )
        completed.append(
            {"position": len(completed) + 1, "stage": name, "folder": folder} | metrics
        )
        journal.commit({"input": fingerprint, "stages": completed})
    return read_latest_output()


def stage_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the output ``rows``, ``text_bytes`` and ``folder`` of each completed stage.

    ``text_bytes`` is null if the output has no text.
    """
    schema = "position int, stage string, rows long, text_bytes long, folder string"
    return files.records_to_df(
        spark, _journal(spark, work_dir).state.get("stages", []), schema
    )


def _journal(spark: SparkSession, work_dir: str) -> files.Journal:
    return files.Journal(spark, files.join_path(work_dir, "journal"))


def _write_with_metrics(df: DataFrame, path: str) -> dict:
    """Write ``df`` as Parquet and return the row count and text size of the written data."""
    df.write.parquet(path)
    text_bytes = (
        F.octet_length("text") if "text" in df.columns else F.lit(None).cast("int")
    )
    written_df = df.sparkSession.read.parquet(path)
    return (
        written_df.agg(
            F.count("*").alias("rows"), F.sum(text_bytes).alias("text_bytes")
        )
        .first()
        .asDict()
    )


def _input_fingerprint(spark: SparkSession, data_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = (files.join_path(data_dir, f"{name}.parquet") for name in INPUT_TABLES)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load([path for path in paths if files.exists(spark, path)])
    return (
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )
