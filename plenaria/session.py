"""Session-level helpers: the shared work folder and bounded broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension that is still broadcast to every task.
DIMENSION_BROADCAST_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    Executors may run anywhere, so a folder of one machine never stands in for it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension only when its row count is within ``max_rows``.

    Beyond the bound the frame is returned as is and the planner falls back to
    a shuffled join (adaptive execution can still broadcast it at run time if
    its real size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
