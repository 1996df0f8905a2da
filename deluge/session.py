"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: calendar days and zoneless event
# times are read in UTC.
REQUIRED_CONF = {"spark.sql.session.timeZone": "UTC"}

#: Bytes of the rows that a task hands to Python at a time. A number of rows alone does not bound its memory.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' results depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Let tasks hand at most about BATCH_BYTES of rows to Python at a time, unless the session has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder with a fixed name under the cluster's shared checkpoint location.

    The location is `spark.checkpoint.dir` (or the SparkContext's checkpoint
    directory); when neither is set it falls back to the SQL warehouse folder,
    which is shared storage wherever managed tables live. A cluster's warehouse on
    local disks is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        on_disk = ":" not in warehouse or warehouse.startswith("file:")
        if on_disk and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.path.join(warehouse, "deluge-work")
    return os.path.join(base, name)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared location, see `lasting_dir`."""
    return lasting_dir(spark, f"{purpose}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
