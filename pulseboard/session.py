"""Session helpers: UTC time handling and the shared folder jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that suit every job in this package. AQE re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions (one user can
# hold a tenth of all feed rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pulseboard",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC instants and every day boundary is a UTC day."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs store their tables, progress markers and streaming checkpoints under
    it, so that they survive the loss of any executor. The folder must be set
    by whoever runs the session; nothing here falls back to a machine-local
    temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that store tables")
    return path.rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table or state folder under the shared folder."""
    return "/".join([shared_dir(spark), "pulseboard", *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
