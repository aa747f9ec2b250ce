"""Session-level helpers: where a run writes, and when a side may be broadcast."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension table (catalog, folder listing, selected
# files) may have and still be broadcast to every task. A catalog lists about
# 650 networks; far larger inputs fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Runs, stages and iterative checkpoints live below it. Only a local session
    without the setting gets a fresh temporary folder of its own; on a cluster
    the setting is required, because machine-local folders do not survive the
    loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="edgeweave-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Broadcast a dimension table only after checking its size.

    ``rows`` is an upper bound already known (for example, the catalog's row
    count for a subset of the catalog); otherwise a count runs over the small
    table. When it is over the limit the table is returned unhinted and Spark
    plans a shuffle join, with AQE free to split skewed partitions.
    """
    n = rows if rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the writes inside the block; the old value is restored on leaving it."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


@contextmanager
def fixed_layout(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution off for the checkpoints written inside the block.

    A checkpoint written under adaptive execution records no partitioning, so
    every later join on its key shuffles it again. Written with the fixed plan,
    it keeps its hash partitioning and later co-partitioned joins read it in
    place. The session's setting is restored on leaving the block.
    """
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield
