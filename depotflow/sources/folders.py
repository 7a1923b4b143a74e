"""Read and write named tables in a directory.

A table is ``<name>.parquet`` or ``<name>.csv``, either a single file or a directory of part files.
Jobs read and write the same layout, so one job's output directory can be another's input.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotflow.sources import files, scratch
from depotflow.sources.schemas import Table
from depotflow.sources.versioned import VersionedTable

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is null and "" is an empty string. Spark reads both as null unless
# nullValue is a sentinel that never appears in the data.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "\0",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


class MissingTable(FileNotFoundError):
    """Raised when a table is not found in any of the searched directories."""


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the start of its month, the partition key for daily facts."""
    return F.trunc(date_col, "month")


class TableFolder:
    """Reads a directory's tables with their declared schemas and writes them in overwrite mode."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "TableFolder":
        """Open ``path``, defaulting to a new location under the shared checkpoint directory."""
        return cls(spark, path or scratch.new_scratch_path(spark, "output"))

    def location(self, *parts: str) -> str:
        """Return the path of an entry in this directory."""
        return files.join_path(self.path, *parts)

    def format_of(self, name: str) -> str | None:
        """Return the table's format, ``parquet`` or ``csv``, or None if it does not exist."""
        for extension in ("parquet", "csv"):
            if files.exists(self.spark, self.location(f"{name}.{extension}")):
                return extension
        return None

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of a table."""
        extension, path = self._find(table)
        temp_path = files.join_path(path, "_temporary")
        if not files.is_file(self.spark, path) and files.exists(self.spark, temp_path):
            raise OSError(f"{path} is being written, or its job was stopped")
        if extension == "csv":
            return self.read_csv(table.name, table.schema, multi_line=table.free_text)
        df = self.spark.read.schema(table.ddl).parquet(path)
        return df if df.columns == table.columns else df.select(table.columns)

    def file_versions(self, table: Table) -> DataFrame:
        """List a table's files with their ``path``, ``length`` and ``modified`` time."""
        _, path = self._find(table)
        listing = self.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return listing.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )

    def read_files(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read a subset of the files listed by ``file_versions``."""
        extension, path = self._find(table)
        if not paths:
            return self.read(table).limit(0)
        if files.is_file(self.spark, path):
            return self.read(table)
        reader = self.spark.read.schema(table.ddl)
        if extension == "csv":
            reader = reader.options(**_CSV_READ_OPTIONS, multiLine=table.free_text)
            reader = reader.schema(self._in_file_order(path, table.schema))
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path) for file_path in paths
        ]
        return reader.load(escaped_paths, extension, basePath=path).select(
            table.columns
        )

    def check_columns(self, table: Table) -> None:
        """Raise if a Parquet table lacks a declared column, which Spark would read as all null."""
        extension, path = self._find(table)
        if extension == "parquet":
            _require_columns(table.columns, self.spark.read.parquet(path).columns, path)

    def read_csv(
        self, name: str, schema: StructType, *, multi_line: bool = True
    ) -> DataFrame:
        """Read a CSV table, matching columns by header name rather than position."""
        path = self.location(f"{name}.csv")
        reader = self.spark.read.options(**_CSV_READ_OPTIONS, multiLine=multi_line)
        df = reader.schema(self._in_file_order(path, schema)).csv(path)
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream. CSV files must contain the declared columns in order."""
        extension, path = self._find(table)
        reader = self.spark.readStream.format(extension).schema(table.ddl)
        if extension == "csv":
            reader = reader.options(**_CSV_READ_OPTIONS, multiLine=table.free_text)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a directory or a glob pattern, but not a single file path.
        if files.is_file(self.spark, path):
            path = self.location(f"{table.name}[.]{extension}")
        return reader.load(path)

    def versioned(
        self,
        table: Table,
        partition_expr: Column | None = None,
        sort_cols: Sequence[str] = (),
    ) -> VersionedTable:
        """Open a versioned table that is updated in batches. Readers can omit ``partition_expr``."""
        return VersionedTable(
            self.spark, self.location(table.name), table.ddl, partition_expr, sort_cols
        )

    def claim(self, job_name: str) -> None:
        """Register a job as this directory's sole owner, raising if another job owns it.

        A second job would mistake the first job's batch IDs for its own and skip its own rows.
        """
        owner_log = files.Journal(self.spark, self.location("_owner"))
        if not owner_log.state:
            owner_log.commit({"job": job_name})
        if owner_log.state["job"] != job_name:
            raise ValueError(
                f"{self.path} belongs to {owner_log.state['job']}; use another folder"
            )

    def row_count(self, name: str) -> DataFrame:
        """Return a Parquet table's ``row_count`` as a single row, even if it has no data files."""
        df = self.spark.read.schema(StructType()).parquet(
            self.location(f"{name}.parquet")
        )
        return df.agg(F.count("*").alias("row_count"))

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        by_month_of: str | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back.

        Optionally partitions by the month of the date column ``by_month_of``, or by ``split_by``.
        """
        path = self.location(f"{name}.parquet")
        if by_month_of:
            writer = df.withColumn("month", month_of(by_month_of)).write.partitionBy(
                "month"
            )
        elif split_by:
            writer = df.hint("rebalance", split_by).write.partitionBy(split_by)
        else:
            writer = df.write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def write_partition(
        self,
        name: str,
        df: DataFrame,
        column: str,
        value: date | int,
        *,
        split_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the ``column=value`` partition of a table and read it back.

        ``split_by`` names an optional subpartition column.
        """
        path = self.location(f"{name}.parquet", f"{column}={value}")
        data_df = df.drop(column)
        writer = (
            data_df.hint("rebalance", split_by).write if split_by else data_df.write
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=split_by
        )
        stored_df = self.spark.read.schema(data_df.schema).parquet(path)
        return stored_df.withColumn(column, F.lit(value)).select(df.columns)

    def write_csv(self, name: str, df: DataFrame, *, gzip: bool = False) -> DataFrame:
        """Overwrite a CSV table and read it back."""
        writer = df.write.options(**_CSV_DIALECT).mode("overwrite")
        writer.csv(self.location(f"{name}.csv"), compression="gzip" if gzip else None)
        return self.read_csv(name, df.schema)

    def _find(self, table: Table) -> tuple[str, str]:
        extension = self.format_of(table.name)
        if extension is None:
            raise MissingTable(f"no table {table.name} in {self.path}")
        return extension, self.location(f"{table.name}.{extension}")

    def _in_file_order(self, path: str, schema: StructType) -> StructType:
        header = self.spark.read.options(**_CSV_DIALECT).csv(path).columns
        _require_columns(schema.names, header, path)
        declared_types = {field.name: field.dataType for field in schema}
        return StructType(
            [
                StructField(name, declared_types.get(name, StringType()))
                for name in header
            ]
        )


def _require_columns(
    required_cols: list[str], actual_cols: list[str], path: str
) -> None:
    if missing := [name for name in required_cols if name not in actual_cols]:
        raise ValueError(f"{path} lacks the columns {missing}")
