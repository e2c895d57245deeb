"""Session construction and the shared folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: instants are handled in UTC and
# adaptive execution re-plans joins and partition counts from runtime sizes
# (this is also what turns small dimension joins into broadcasts, after
# measuring them, instead of broadcasting on faith).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "pitwall", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, leave ``master`` unset and pass the cluster's own settings in
    ``extra``; ``spark.checkpoint.dir`` must then name shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a single machine (a laptop or a test), a
    private folder is created and registered so that later calls in this
    session agree.  On a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="pitwall-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path.rstrip("/")


def fresh_table_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run's output table ``name``."""
    base = checkpoint_dir(spark)
    return f"{base}/pitwall-tables/{name}/run-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def materialize(df, name: str = "materialized"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one prepared table feeds several branches of a plan: the
    branches then scan the written table (with column pruning) instead of
    recomputing it, and lineage is cut there, so a lost executor never
    re-runs the upstream job.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = fresh_table_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
