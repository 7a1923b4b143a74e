"""Versioned Parquet tables that incremental and streaming jobs update one batch at a time.

Spark cannot overwrite files that the same job reads, and an interrupted overwrite loses data.
Each batch therefore writes its changed partitions to a new directory, then commits a journal
entry that points readers at them. Until that commit, readers see the previous version.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.sources import files

_PARTITION_COLUMN = "part"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# IDs and keys rarely repeat within a day, so Spark's default codec compresses them poorly.
_CODEC = "zstd"


class VersionedTable:
    """A table whose partitions are replaced in a single atomic commit.

    ``partition`` must yield low-cardinality, path-safe values, such as dates or months.
    Batch IDs increase from 0, which lets a restarted job detect batches it has already applied.
    Rows within each file are sorted by ``order``; clustering similar rows improves compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition = partition
        self._label = F.lit(0) if partition is None else partition
        self._order = order
        self._path = path
        self._schema = schema
        self._journal = files.Journal(spark, files.join_path(path, "_journal"))

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._journal.state.get("batch", -1)

    @property
    def versions(self) -> dict[str, int]:
        """The ID of the batch that last replaced each partition, including partitions left empty."""
        return self._journal.state.get("versions", {})

    def has_applied(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been applied to the table."""
        return batch_id <= self.last_batch

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(self._label.alias(_PARTITION_COLUMN)).distinct()
        return [
            row[0] or _NULL_PARTITION
            for row in partitions_df.selectExpr(
                f"string({_PARTITION_COLUMN})"
            ).collect()
        ]

    def partitions_from(self, start_date: date) -> list[str]:
        """Return the partitions on or after ``start_date``, plus the null partition.

        Only valid for tables partitioned by date.
        """
        return [
            part
            for part in self.versions
            if part == _NULL_PARTITION or part >= start_date.isoformat()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        paths = [
            files.join_path(
                self._folder(self.versions[part]), f"{_PARTITION_COLUMN}={part}"
            )
            for part in self._journal.state.get("filled", [])
            if partitions is None or part in partitions
        ]
        df = self.spark.read.schema(self._schema).parquet(*paths)
        # limit(0) lets the optimizer prune this side of a union or join.
        return df if paths else df.limit(0)

    def replace(
        self,
        batch_id: int,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        laid_out: bool = False,
    ) -> None:
        """Atomically overwrite ``partitions``, or the whole table, with ``df``.

        Set ``laid_out`` to skip the shuffle when each task already holds few table partitions.
        """
        if self.has_applied(batch_id):
            raise ValueError(f"batch {batch_id} is already part of {self._path}")
        output_df = df.withColumn(_PARTITION_COLUMN, self._label)
        if self.partition is not None and not laid_out:
            # Rebalance for few, evenly sized files per partition; large ones are split across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if self._order:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *self._order)
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id),
            mode="overwrite",
            partitionBy=_PARTITION_COLUMN,
            compression=_CODEC,
        )
        written = set(self._partitions_in(batch_id))
        replaced = (
            written | set(self.versions) if partitions is None else set(partitions)
        )
        if not written <= replaced:
            raise ValueError(f"rows fall outside the partitions {sorted(replaced)}")
        non_empty = set(self._journal.state.get("filled", [])) - replaced | written
        versions = self.versions | dict.fromkeys(sorted(replaced), batch_id)
        self._journal.commit(
            {"batch": batch_id, "versions": versions, "filled": sorted(non_empty)}
        )

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        laid_out: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Idempotent: a batch that has already been applied is skipped.
        """
        if not self.has_applied(batch_id):
            affected = self.partitions_of(changes_df)
            self.replace(
                batch_id,
                merge_fn(self.read(affected), changes_df),
                affected,
                laid_out=laid_out,
            )

    def superseded_folders(self) -> list[str]:
        """List directories the current version no longer reads, for a retention job to expire."""
        dir_names = files.list_names(self.spark, self._path)
        batch_ids = sorted(int(name.removeprefix("batch-")) for name in dir_names)
        return [
            files.join_path(self._folder(batch_id), f"{_PARTITION_COLUMN}={part}")
            for batch_id in filter(self.has_applied, batch_ids)
            for part in self._partitions_in(batch_id)
            if self.versions.get(part) != batch_id
        ]

    def _folder(self, batch_id: int) -> str:
        return files.join_path(self._path, f"batch-{batch_id}")

    def _partitions_in(self, batch_id: int) -> list[str]:
        dir_names = files.list_names(self.spark, self._folder(batch_id))
        return [name.removeprefix(f"{_PARTITION_COLUMN}=") for name in dir_names]


class DerivedTable(VersionedTable):
    """A materialized view of ``source`` that shares its partitioning and refreshes per partition."""

    def __init__(
        self,
        path: str,
        source: VersionedTable,
        derive_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(
            source.spark, path, derive_fn(source.read([])).schema, source.partition
        )
        self._source = source
        self._derive = derive_fn

    def catch_up(self) -> None:
        """Recompute the partitions that have changed in the source since the last refresh."""
        source = self._source
        if not self.has_applied(source.last_batch):
            stale = [
                part
                for part, batch_id in source.versions.items()
                if not self.has_applied(batch_id)
            ]
            self.replace(source.last_batch, self._derive(source.read(stale)), stale)
