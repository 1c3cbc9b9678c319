"""Persist intermediate results to shared storage so that they survive executor loss.

Scratch space is a per-application folder under ``spark.checkpoint.dir``. It is removed when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from dealmill.sources.files import ManagedFolder

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch space."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in scratch space and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate size statistics
    for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**write_options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or only those matching ``condition``, e.g. for a convergence check."""
    materialized = materialize(df)
    return (
        materialized,
        (materialized if condition is None else materialized.where(condition)).count(),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and the order within partitions."""
    _get_application_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so that a long-running stream does not fill the disk."""
    folder = ManagedFolder(spark, _get_application_folder(spark))
    token = _block_folder.set(str(folder))
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _application_lock:
        app_id = sc.applicationId
        if app_id not in _application_folders:
            folder = ManagedFolder(spark, _get_scratch_root(spark))
            folder.remove_at_exit()
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(str(folder))
            _application_folders[app_id] = str(folder)
        return _application_folders[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    return Path(tempfile.gettempdir()).as_uri()
