"""Temporary tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartquote.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path accessible to every executor.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    temp_dir = files.TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return f"{temp_dir.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's temporary tables on exit, so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return files.write_table(rows, scratch_path(rows.sparkSession, "rows"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartquote-"))
    return sc.getCheckpointDir()
