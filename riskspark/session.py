"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job in the library relies on: ANSI semantics stay on,
# AQE re-plans joins and coalesces small shuffle partitions at runtime,
# and timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, reports, models and stream checkpoints live under it, so
    every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running jobs")
    return root.rstrip("/")


def work_root(spark: SparkSession, data_root: str) -> str:
    """Per-dataset work folder under the checkpoint root.

    Outputs of runs over different input folders never mix: the folder
    name carries a digest of the input location.
    """
    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/riskspark/{digest}"
