"""Where jobs keep their working files, and how they read named tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("lakeload")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must see this folder, so intermediate tables, staging
    folders and streaming checkpoints go below it.  Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its working files"
            )
        root = tempfile.mkdtemp(prefix="lakeload-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeload/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def committed(spark: SparkSession, path: str, prefix: str = "attempt-") -> list[str]:
    """The folders below ``path`` that hold a finished write, in name order.

    Every write attempt has a folder of its own, and Spark puts its ``_SUCCESS``
    marker there last.  What a failed attempt left behind is never read, so the
    step can simply run again.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    done = [f for f in folders if f.getName().startswith(prefix) and fs.exists(hadoop.Path(f, "_SUCCESS"))]
    return sorted(f.toString() for f in done)


def write_attempt(df: DataFrame, path: str, prefix: str = "attempt-") -> None:
    """Write ``df`` to a new folder below ``path``; its rows count once the write is finished."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(f"{path.rstrip('/')}/{prefix}{uuid.uuid4().hex}")


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` below ``path`` unless a finished write is already there; returns whether it wrote.

    Deterministic steps (a replayed stream batch) use this to be idempotent
    without deleting anything.  Read the rows with :func:`committed`.
    """
    if committed(df.sparkSession, path):
        return False
    write_attempt(df, path)
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
