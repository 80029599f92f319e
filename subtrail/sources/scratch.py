"""Working data in the folder that the cluster shares, ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they outlive any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from subtrail.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="subtrail-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, which is deleted when the enclosing ``scratch_scope`` exits."""
    path = files.new_owned_path(
        files.qualify_path(spark, f"{get_shared_folder(spark)}/subtrail"), label
    )
    scope = _scope.get()
    if scope is not None:
        scope.callback(files.remove_own, spark, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch paths created inside the block or decorated function.

    DataFrames that read those paths must be consumed before then. Paths created outside any scope
    are not cleaned up.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, avoids recomputation and gives Spark size statistics.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
