"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library relies on.  AQE re-plans joins at runtime: it turns a
# sort-merge join into a broadcast join only when the measured shuffle output
# is below the threshold, splits skewed join partitions, and coalesces small
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "trialcart") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating one only for local runs.

    On a cluster `spark.checkpoint.dir` must name shared storage; a folder on
    one machine would be lost with that machine, so it is never invented there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trialcart jobs")
    folder = tempfile.mkdtemp(prefix="trialcart-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    `spark.trialcart.outputDir` names it; otherwise tables go to a
    `trialcart-tables` folder beside the checkpoints, which is shared storage
    on a cluster.
    """
    configured = spark.conf.get("spark.trialcart.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark) + "/trialcart-tables"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables (streams, models)."""
    return f"{output_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def result_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the named result tables made from the sources in `data_dir`.

    Each source folder has its own, so results of one never replace those of another.
    """
    key = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds `path`; one without a scheme is looked up in its default file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
