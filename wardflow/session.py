"""Spark session helpers: a sensibly configured session and the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write below the folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; it is only set here when a caller
(a test, a laptop run) passes one explicitly and the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join partition even where that adds a shuffle before an aggregation, so
    # the partial aggregation runs on the split parts.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "wardflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution, UTC time and no web UI.

    ``conf`` entries override the defaults (e.g. ``spark.sql.shuffle.partitions`` sized to the data).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and ``default`` is given, the
    default becomes the session's checkpoint folder; otherwise a missing setting is an error, since a
    machine-local fallback would break on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if default is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
            )
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        configured = default
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in a new folder below the shared checkpoint folder. What is written there may hold patients'
    data; the folder is deleted when the application ends."""
    folder = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{folder}/{name}"


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written table) in one job, where
    ``DataFrame.checkpoint()`` would compute the rows twice without a cache.

    Without a configured checkpoint folder the rows stay lazy: a machine-local fallback would
    break on a cluster, and the result is the same.
    """
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
