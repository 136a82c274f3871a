"""Session helpers: a session for local runs and per-job work folders.

Jobs that write durable intermediate data (staged merges, published tables,
message logs, stream checkpoints) put it under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be a shared file
system.  A private temporary folder is only used when that setting is absent
and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "innsight", cores: int = 8,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, ANSI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job data, read from the session.

    Falls back to a fresh temporary folder only in local mode, and records it
    as the session's checkpoint folder so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
                "that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="innsight-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one run of ``job``."""
    return f"{checkpoint_root(spark)}/innsight/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    Cuts the lineage: a lost executor costs no more than the tasks it ran, and
    later readers don't repeat the work."""
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
