"""Intermediate results, written to the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 200_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cinelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new path in the shared folder and delete it recursively on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which also truncates the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` with :func:`materialize` and delete the checkpoint on exit."""
    checkpointed_df = materialize(rows)
    folder = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed_df
    finally:
        file_system, path = files.resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(path, True)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared folder and read them back.

    Unlike a checkpoint, the copy uses columnar compression and supports column pruning.
    """
    return stage_in(rows, new_scratch_path(rows.sparkSession, label))


def stage_in(rows: DataFrame, folder: str) -> DataFrame:
    """Like :func:`stage`, but write to ``folder``, which must not exist yet."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    rows = materialize(rows)
    return rows, rows.count()


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the row count is at most ``max_rows``.

    Intended for narrow tables. Larger inputs get no hint and are left to a shuffle join.
    """
    rows, row_count = materialize_with_count(rows)
    return F.broadcast(rows) if row_count <= max_rows else rows
