"""Session helpers: where a job keeps the tables it writes.

Jobs write their zones (clean, conform, reports, stream state) under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor sees them and lineage can be cut by writing and reading back.
Each run takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only when unset.

    A session on a cluster must name the folder itself: executors do not share local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="roastmart-"))
        current = sc.getCheckpointDir()
    return current


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A new, empty storage root for one job run under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def local_session(app_name: str = "roastmart", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trying the library on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
