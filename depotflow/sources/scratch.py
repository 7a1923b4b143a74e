"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.files import join_path, delete_on_exit

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and have Spark checkpoint there.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="depotflow-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a per-node or smaller DataFrame, so plans that reuse it compute it only once."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a fact-sized DataFrame as Parquet, to be deleted when the application exits.

    Parquet is smaller than a checkpoint and supports predicate pushdown and column pruning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, mode="errorifexists")
    delete_on_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
