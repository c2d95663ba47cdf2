"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.storage.folder import Folder, remove_checkpoint

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CHECKPOINT_DIR_LOCK = Lock()
_TRACKED_INTERMEDIATES: ContextVar[list[DataFrame] | None] = ContextVar(
    "intermediates", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, without that setting, a temporary one in the warehouse."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or current_dir
            or _create_warehouse_temp_dir(spark)
        )
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_warehouse_temp_dir(spark: SparkSession) -> str:
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.uri.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return warehouse.locate(warehouse.make_unique("tillhouse_", temporary=True))


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under the shared checkpoint directory. It is deleted on application exit."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    return checkpoint_dir.locate(checkpoint_dir.make_unique("scratch_", temporary=True))


@contextmanager
def intermediates() -> Iterator[None]:
    """On exit, delete the checkpoints this thread materialized in the block. Only data written to tables persists."""
    tracked_dfs: list[DataFrame] = []
    token = _TRACKED_INTERMEDIATES.set(tracked_dfs)
    try:
        yield
    finally:
        _TRACKED_INTERMEDIATES.reset(token)
        for df in tracked_dfs:
            remove_checkpoint(df)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Use for results that are read several times."""
    get_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    if (tracked_dfs := _TRACKED_INTERMEDIATES.get()) is not None:
        tracked_dfs.append(df)
    return df


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and return it with the values of the given aggregate metrics.

    An ``Observation`` would avoid the second pass, but breaks later MLlib model serialization in the same session.
    """
    df = materialize(df)
    return df, tuple(df.agg(*metrics).collect()[0])
