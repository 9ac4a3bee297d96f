"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # State of streams that remember all they have seen lives on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roadrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume (UTC session zone)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, models and outputs there so that any
    executor can read them after another is lost.  A session that names no
    checkpoint folder gets one inside its warehouse, which all executors share
    too.  Spark creates the folders when it writes to them.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work")
    return "/".join([sc.getCheckpointDir().rstrip("/"), "roadrisk", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads; a failing store raises its error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under :func:`work_dir` for one run's scratch output."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def checkpoint(df, spark: SparkSession | None = None):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = spark or df.sparkSession
    work_dir(spark)
    return df.checkpoint(eager=True)
