"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealmart.common import files, settings
from dealmart.errors import DealmartError

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise DealmartError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealmart-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the folder that the cluster shares, `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder.
    """
    return f"{_get_shared_dir(spark)}/dealmart-{purpose}-{uuid.uuid4().hex}"


def _through(rows: DataFrame, folder: str) -> DataFrame:
    # By default, Spark retains shuffle files until garbage collection happens to run.
    with settings.temporarily(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return _through(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession, parent: str | None = None) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted on exit.

    Files are written to a new directory under `parent`, which defaults to shared scratch storage.
    """
    with files.temporary_folder(spark, parent or _get_shared_dir(spark)) as folder:
        yield lambda rows: _through(rows, f"{folder}/{uuid.uuid4().hex}")


def iterate_until_converged(
    start: DataFrame,
    step: Callable[[DataFrame, Materializer], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until convergence, keeping at most two iterations on disk at a time."""
    spark = start.sparkSession
    with ExitStack() as exit_stack:
        df = exit_stack.enter_context(workspace(spark))(start)
        while not has_converged(df):
            with exit_stack.pop_all():
                checkpoint = exit_stack.enter_context(workspace(spark))
                df = checkpoint(step(df, checkpoint))
        return materialize(df)
