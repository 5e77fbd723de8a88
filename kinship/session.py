"""Session settings the jobs rely on.

``shared_folder`` returns the cluster-wide folder for checkpoints, stream
state and intermediate tables. It is read from the session
(``spark.checkpoint.dir``); only a local-mode session without one gets a
fresh private folder, because on a cluster a machine-local folder would not
survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins at run time: broadcast small sides, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Keep the hub account's partitions from staying whole: split anything
    # five times the median and over 64 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}

# What one task of a ``small_tasks`` job reads: a few MB of ids take over ten times that once hashed or sorted.
SMALL_TASKS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "8m"}


# Tables that the running ``tidy`` job has staged so far.
_staged: ContextVar[list | None] = ContextVar("staged", default=None)


def configure(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to the session's SQL settings."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new private one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="kinship-shared-")
    sc.setCheckpointDir(folder)
    return folder


def new_subfolder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    For a parsed table that several branches of one job read: the text is
    parsed once, the branches read compact columnar rows (with real size
    statistics for the planner), and a lost executor does not send the job
    back to the raw text.
    """
    spark = df.sparkSession
    path = new_subfolder(spark, "staged")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_at = path
    if (mine := _staged.get()) is not None:
        mine.append(table)
    return table


def discard(table) -> None:
    """Delete a table that ``stage`` wrote, once nothing reads it any more."""
    jvm = table.sparkSession.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table.staged_at)
    path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``job`` returns and delete every other table that it staged, also if it fails."""

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        mine: list = []
        token = _staged.set(mine)
        try:
            result = job(*args, **kwargs)
            if not any(result is table for table in mine):
                result = stage(result)
            mine[:] = [table for table in mine if table is not result]
        finally:
            _staged.reset(token)
            for table in mine:
                discard(table)
        if (outer := _staged.get()) is not None:
            outer.append(result)
        return result

    return run


def small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job(spark, ...)`` with more tasks where tables are larger, not with larger ones; settings are put back after it."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        before = {key: spark.conf.get(key) for key in SMALL_TASKS_CONF}
        try:
            for key, value in SMALL_TASKS_CONF.items():
                spark.conf.set(key, value)
            return job(spark, *args, **kwargs)
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)

    return run
