"""Running NumPy and Arrow code inside Spark tasks, on a bounded amount of text at a time."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import depotflow
from depotflow.llm import arrays
from depotflow.llm.corpus import unique_column_name
from depotflow.sources import files, scratch

SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_sessions_with_package = weakref.WeakSet()


def annotate(
    docs: DataFrame, kernel: Callable[..., Sequence], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns ``ddl``, replacing any of the same name.

    ``kernel`` gets a slice of ``text`` and of each further input, and returns one array for each
    new column. No other column leaves the JVM.
    """
    _prepare_session(docs.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(
                kernel(*part.columns), arrow_schema
            ).to_struct_array()

    # Otherwise a filter on the result is pushed below it, and the kernel runs twice.
    function = F.arrow_udf(per_text, schema).asNondeterministic()
    name = unique_column_name(docs)
    added = docs.withColumn(name, function(F.struct("text", *inputs)))
    return added.withColumns(
        {field: F.col(name)[field] for field in schema.names}
    ).drop(name)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields lists of NumPy or Arrow columns."""
    _prepare_session(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield _to_record_batch(columns, schema)

    per_partition.__name__ = task.__name__
    return rows.mapInArrow(per_partition, ddl)


def slice_batches(
    batches: Iterable[pa.RecordBatch], most: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts with at ``most`` so many bytes of ``text``, plus one whole text."""
    most = most or SLICE_BYTES
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, stop in pairwise(
            arrays.run_bounds(arrays.offsets(sizes)[:-1] // most)
        ):
            yield batch.slice(start, stop - start)
            # Arrow's allocator would keep its peak beside NumPy's, for as long as the worker lives.
            pa.default_memory_pool().release_unused()


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each run of equal integer ``keys`` in sorted batches. The caller bounds a run's size."""
    for key, run in stream_groups(batches, *keys):
        parts = list(run)
        yield key, parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def stream_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """As ``groups``, for runs of any size: each comes as a stream of batches."""

    def fragments() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(arrays.run_bounds(*columns).tolist()):
                key = tuple(column.item(start) for column in columns)
                yield key, batch.slice(start, stop - start)

    for key, run in groupby(fragments(), itemgetter(0)):
        yield key, map(itemgetter(1), run)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Join successive batches until they have ``rows`` together. No batch is cut."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        if (size := size + batch.num_rows) >= rows:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.concat_batches(waiting)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column from its flat values and the length of each list."""
    return pa.ListArray.from_arrays(arrays.offsets(lengths).astype(np.int32), values)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    typed = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ready a session for Python tasks. Unless it says otherwise, batches are one slice large."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    if spark.sparkContext not in _sessions_with_package:
        _ship_package(spark)
        _sessions_with_package.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Let executors import this package although it is installed only where the job starts."""
    package = Path(depotflow.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch.new_scratch_path(spark, package.name)}.zip"
    files.write_bytes(spark, path, content.getvalue())
    files.delete_on_exit(spark, path)
    spark.sparkContext.addPyFile(files.to_uri(spark, path))
