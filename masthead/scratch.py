"""Intermediate files on shared storage, accessible to all executors and safe from executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from masthead.errors import MastheadError
from masthead.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MastheadError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="masthead-"))
    return sc.getCheckpointDir()


def _folder_prefix(spark: SparkSession, purpose: str) -> str:
    app_folder = f"{_shared_folder(spark)}/masthead-{spark.sparkContext.applicationId}"
    return f"{_SCOPE_FOLDER.get() or app_folder}/{purpose}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch folder on shared storage."""
    return f"{_folder_prefix(spark, purpose)}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for an empty scratch folder, deleted on exit even after an error."""
    prefix = _folder_prefix(spark, purpose)
    return FileSystem(spark, prefix).temporary_folder(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back.

    This truncates the lineage and gives every downstream reader the same rows. Unlike a checkpoint,
    the copy is columnar and has accurate size statistics, so Spark can prune columns and choose
    suitable join strategies.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete all scratch files that this thread created inside the block.

    Yields:
        A ``materialize`` function for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with temporary_folder(spark, "scope") as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _SCOPE_FOLDER.reset(token)
