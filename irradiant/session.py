"""Session settings and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the operators: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create a session for local runs with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh folder
    under the system temporary directory is taken and registered, so that
    tests and local runs work.  On a cluster the setting is required, since a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="irradiant-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names itself, the same in every session; else this session's own."""
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run of job ``name`` under the shared root; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str, part: str = "_SUCCESS") -> bool:
    """Whether ``part`` is in the folder ``path``, by default the mark of a finished table, on any file system that Spark knows."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, part)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)
