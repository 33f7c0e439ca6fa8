"""Session settings and the shared work folder.

Every job interprets wire timestamps and derives dates and hours in UTC, so the
session time zone is pinned to UTC before a plan is built.  Jobs that land tables
(ingestion, upserts, exports) write below the folder named by
``spark.checkpoint.dir``; on a cluster this must be shared storage.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every date and hour key assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which
    is then recorded as the session's checkpoint folder.  A cluster session without
    the setting is an error: executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage before running fxlake jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "fx") -> str:
    """A catalog database name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the work root (a reliable
    checkpoint), so later size checks and joins read the stored rows instead of
    recomputing the plan, and executor loss cannot lose them."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
