"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "saletide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is.  Only a local-mode session without one gets a fresh private
    folder, so tests and single-machine runs work; on a cluster a missing
    setting is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="saletide-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize_table(df: DataFrame, name: str = "table", path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet, at ``path`` or under the shared folder, and read it back.

    The written table cuts the lineage (a lost executor never replays the
    plan), is computed in a single job, and later readers scan only the
    columns they use.  It is deleted when the application ends, as no
    DataFrame can read it after that.
    """
    spark = df.sparkSession
    path = path or f"{shared_dir(spark, 'materialized')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)
