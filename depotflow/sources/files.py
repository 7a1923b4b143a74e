"""Helpers for small metadata files stored alongside tables, using the Hadoop FileSystem API."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *parts: str) -> str:
    """Join path parts; works for URIs as well as local paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for non-Spark readers and writers."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory of part files."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def records_to_df(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    """Convert a small list of records to a DataFrame, parsing ISO strings in date columns."""
    return spark.tvf.inline(
        F.from_json(F.lit(json.dumps(records)), f"array<struct<{ddl}>>")
    )


class Journal:
    """Records a job's progress as numbered JSON entries; the latest is the current state.

    Commits are atomic: each entry is written to a hidden temporary file and then renamed.
    The log supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = list_names(spark, folder)
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.state: dict = (
            read_json(spark, join_path(folder, names[-1])) if names else {}
        )

    def entries(self, ddl: str) -> DataFrame:
        """Return one row per committed entry, with the fields declared in ``ddl``."""
        if not self._number:
            return records_to_df(self._spark, [], ddl)
        return self._spark.read.json(
            join_path(self._folder, "*.json"), ddl, multiLine=True
        )

    def commit(self, state: dict) -> None:
        """Atomically append ``state`` as the latest entry."""
        temp_path = join_path(self._folder, f"_{uuid.uuid4().hex}")
        write_json(self._spark, temp_path, state)
        fs, source = _resolve(self._spark, temp_path)
        _, target = _resolve(
            self._spark, join_path(self._folder, f"{self._number + 1:010d}.json")
        )
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"another job has written to the journal in {self._folder}")
        self._number += 1
        self.state = state


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
