"""Session settings and shared storage locations.

Jobs run in whatever session the caller owns. ``prepare_session`` only sets the
SQL options the jobs rely on (UTC rendering of instants, adaptive execution with
skew-join splitting). Stores and checkpoints live under the cluster's shared
``spark.checkpoint.dir``; a private folder is set only when that is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    for key, value in SQL_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master without one (development, tests) a private folder is set; on a
    cluster a missing setting is an error, since no machine-local folder is shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    private = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(private)
    return private


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex}"


def local_session(app: str = "ledgerline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
