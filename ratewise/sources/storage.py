"""Where jobs write, and how a table is replaced without readers seeing a half-written one.

Shared folder
    Jobs write intermediate and result tables under the folder named by the session's
    checkpoint directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
    which on a cluster is shared storage that survives the loss of any executor. Only a
    session running in local mode without one gets a fresh local folder, because there the
    local disk *is* the whole cluster.

Snapshot tables
    A snapshot table is a folder of versions ``v-<time>-<id>``. Spark's file committer writes
    ``_SUCCESS`` only after every task has committed, so the newest version holding
    ``_SUCCESS`` is the current one: an interrupted write leaves the previous version in
    place, and readers see the old or the new rows, never a mix. Read it with `read_snapshot`; version
    folders are not named like partitions, so a plain read of the table fails instead of mixing versions.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v-"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up only for local sessions lacking one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a folder on shared storage"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ratewise/{job}/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of `df`, written to a fresh folder and read back. A cached table keeps the shuffle files of the
    joins that made it for as long as it is used; a stored one needs none of them."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def filesystem(spark: SparkSession, path: str):
    """(Hadoop path, its file system) for `path`, so any storage Spark can use works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest committed version of a snapshot table, or None. A version is
    committed once `marker` (relative to the version folder) exists."""
    hpath, fs = filesystem(spark, table_dir)
    if not fs.exists(hpath):
        return None
    committed = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
            if fs.exists(done):
                committed.append(name)
    if not committed:
        return None
    return f"{table_dir.rstrip('/')}/{max(committed)}"


def new_version_path(table_dir: str) -> str:
    """Folder for a new, not yet committed version of a snapshot table."""
    return f"{table_dir.rstrip('/')}/{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write `df` as a new version of the snapshot table and return its path."""
    path = new_version_path(table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the current version of a snapshot table (empty when `schema` is given and
    nothing is committed yet)."""
    path = current_version(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot in {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
