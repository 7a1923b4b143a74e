"""File tracking for incremental jobs, so that each source file is ingested once.

Each batch is one checkpoint log entry that lists only its own files. Spark finds new files by
anti-joining the directory listing against all entries, so neither an entry nor the file list on
the driver grows with the ingestion history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.sources.files import Journal, records_to_df
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import Table
from depotflow.sources.scratch import checkpoint

MAX_FILES = 100_000

_FILE_SCHEMA = "path string, length bigint, modified bigint"


class Deliveries:
    """Tracks which files of ``table`` a job has ingested, using the checkpoint log at ``path``.

    The directory is listed once, at initialization. An overwritten file is treated as new.
    """

    def __init__(
        self, source: TableFolder, table: Table, path: str, max_files: int = MAX_FILES
    ):
        if max_files < 1:
            raise ValueError("a delivery must have room for at least one file")
        self._inbox = source
        self._table = table
        self._max_files = max_files
        self._journal = Journal(source.spark, path)
        self._present = checkpoint(source.file_versions(table))

    @property
    def latest(self) -> dict | None:
        """The plan committed with the latest batch, or None if there are no batches yet."""
        return self._journal.state["plan"] if self._journal.state else None

    def waiting(self) -> list[dict]:
        """Return up to ``max_files`` files not yet assigned to a batch, oldest first."""
        entries = self._journal.entries(f"files array<struct<{_FILE_SCHEMA}>>")
        pending_files = self._present.join(
            entries.select(F.inline("files")), self._present.columns, "anti"
        )
        return [
            file.asDict()
            for file in pending_files.orderBy("modified", "path").take(self._max_files)
        ]

    def take(self, files: Sequence[dict], plan: dict) -> None:
        """Commit ``files`` as the next batch, together with the job's ``plan`` for them."""
        self._journal.commit({"files": list(files), "plan": plan})

    def latest_rows(self) -> DataFrame:
        """Read the latest batch. Files overwritten since its commit are left to a later batch."""
        batch_files = records_to_df(
            self._inbox.spark, self._journal.state["files"], _FILE_SCHEMA
        )
        unchanged_files = self._present.join(batch_files, self._present.columns, "semi")
        return self.read([file.asDict() for file in unchanged_files.collect()])

    def read(self, files: Sequence[dict]) -> DataFrame:
        """Read a subset of the files returned by ``waiting``."""
        return self._inbox.read_files(self._table, [file["path"] for file in files])
