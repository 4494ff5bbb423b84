"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from spanloom.session import is_local
from spanloom.sources.folder import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_folders: dict[str, TemporaryFolder] = {}
_step_folders: ContextVar[dict[str, TemporaryFolder]] = ContextVar(
    "step_folders", default=_process_folders
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's shared folder. Files there are not cleaned up automatically."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. Files are deleted when the process or ``short_lived`` block exits.

    This truncates the lineage and, unlike caching, also gives the planner the actual size of the result.
    """
    spark = rows.sparkSession
    parent = _application_folder(spark)
    folders = _step_folders.get()
    if parent not in folders:
        folders[parent] = TemporaryFolder(Folder(spark, parent))
    path = f"{folders[parent].path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote in this block so long-running jobs do not accumulate them."""
    folders: dict[str, TemporaryFolder] = {}
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        _remove_folders(folders)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the rows for reuse across several outputs, and unpersist them on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/spanloom-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        configured := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spanloom-"))
    return context.getCheckpointDir()


def _remove_folders(folders: dict[str, TemporaryFolder]) -> None:
    # Best-effort cleanup: the JVM may already have shut down, and leftover files are harmless.
    with suppress(Py4JError, OSError):
        for folder in folders.values():
            folder.remove()


atexit.register(_remove_folders, _process_folders)
