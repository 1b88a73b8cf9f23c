"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (runtime broadcast of small
# join sides, skew-join splitting of hot keys, partition coalescing), UTC
# timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}

# Register tables (schemes, providers, types, appointments, field rules) are
# broadcast only while they stay below this many rows; above it the join falls
# back to a shuffle join.
REGISTER_BROADCAST_ROWS = 2_000_000


def build_session(master: str = "local[*]", app: str = "schemescope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the cluster's ``spark.checkpoint.dir``.

    The setting is read from the session; a caller without one (a test, a laptop
    run) must set it before calling.
    """
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make the session's checkpoint folder usable by ``DataFrame.checkpoint``.

    The cluster's ``spark.checkpoint.dir`` is used when set. Where it is unset,
    ``fallback`` is used; without a fallback a local-mode session (one machine,
    so a local folder is shared by all its tasks) gets a fresh temporary folder,
    and a cluster session is refused.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if fallback is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
            fallback = tempfile.mkdtemp(prefix="schemescope-ckpt-")
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and plan on from there.

    A reliable checkpoint survives lost executors, and later plans start from
    a scan instead of re-optimising the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = REGISTER_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it is below ``max_rows``.

    Used for the register, which grows with the number of schemes, not with the
    volume of returns. Above the bound the plain DataFrame is returned and the
    planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
