"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is kept there survives the loss of any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchledger.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the `scratch_scope` or application exits."""
    folder = filesystem.join(get_checkpoint_dir(spark), f"{prefix}-{uuid4().hex}")
    cleanup = filesystem.make_temporary_folder(spark, folder)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context.

    Results that must outlive the context have to be written to a folder created outside it.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so downstream plans reuse it without recomputation."""
    spark = df.sparkSession
    folder = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchledger-"))
    return sc.getCheckpointDir()
