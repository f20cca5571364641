"""Working folders on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import apply_required_settings
from gaugehouse.sources.files import TemporaryFolder

_short_lived: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugehouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder on shared storage and return its path.

    It is deleted when the enclosing ``short_lived`` block exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(
        spark, f"{_shared_folder(spark)}/gaugehouse-{label}-{uuid4().hex}"
    )
    _short_lived.get([]).append(folder)
    return str(folder)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete this block's scratch folders on exit so long-running jobs do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _short_lived.set(created_folders)
    try:
        yield
    finally:
        _short_lived.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch Parquet files and reading it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning for
    downstream reads, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    apply_required_settings(spark)
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
