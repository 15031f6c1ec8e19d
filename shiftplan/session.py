"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import settings


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Outputs that must survive the loss of an executor (checkpoints, staged
    tables, stream state) live under it. Only a local session without the
    setting gets a private folder of its own, which is then registered as the
    checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="shiftplan-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = settings.BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it below ``max_rows``.

    Above the bound the DataFrame is returned unhinted and the planner keeps a
    shuffle join (or converts it at run time through adaptive execution).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run.

    Only for folders returned by :func:`new_run_dir` within the same job;
    never for paths that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
