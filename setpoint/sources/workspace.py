"""Where jobs write their tables, snapshots and stream checkpoints.

Everything lives under the shared folder named by ``spark.checkpoint.dir`` so
that it survives the loss of any executor. Only a local-mode session that names
no such folder gets a fresh private folder; any other session without it fails
early rather than write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach; "
            "jobs write their tables and checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="setpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one written table or stream run."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, spark: SparkSession, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a new folder and read it back.

    The reloaded frame has no lineage before the write, so later stages never
    recompute upstream work when an executor is lost.
    """
    path = new_location(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def cut_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Reliable checkpoint in the shared folder (never a local one)."""
    shared_root(spark)
    return df.checkpoint(eager=True)
