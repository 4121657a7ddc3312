"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every day, hour and minute boundary
    in this library is a UTC boundary."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only a
    local session without the setting gets a private temporary folder, which is
    then registered as the checkpoint folder of the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="quantlake-")
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quantlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` to the checkpoint folder and continue from the stored
    copy: long plans stay small and a lost executor recomputes only from here."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
