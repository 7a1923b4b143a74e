"""Stream a table's incoming files to a micro-batch handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from depotflow.plans.star import StarSchema
from depotflow.sources.folders import TableFolder
from depotflow.sources.schemas import Table


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval for a file stream.

    If ``every`` (e.g. "5 minutes") is unset, the stream processes the available files and stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_file_stream(
    star: StarSchema,
    table: Table,
    output: TableFolder,
    process_batch: Callable[[int, DataFrame], object],
    trigger_config: Pace,
) -> None:
    """Call ``process_batch(batch_id, batch_df)`` on files of ``table`` that no earlier run has read.

    Batch IDs start at 1, because 0 is reserved for a table's initial load.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        star.folder_of(table)
        .read_stream(table, trigger_config.files_per_batch)
        .writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_id + 1, batch_df)
        )
        .option("checkpointLocation", output.location("_stream"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
