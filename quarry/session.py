"""Session helpers: building a session for scripts and tests, shared scratch space, unique names."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry",
                  checkpoint_dir: str | None = None, warehouse_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution coalesces small shuffles and splits skewed join partitions at run time.
    On a cluster the session is normally supplied by the platform; this helper is for scripts
    and tests. ``checkpoint_dir`` is only applied when the session does not already name one;
    ``warehouse_dir`` places managed tables (it only takes effect for a new session).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, ready for ``checkpoint()``.

    Jobs that stage files, keep stream checkpoints or write run logs put them below this folder,
    which every executor can reach. Only a session in local mode, where all tasks share one machine,
    gets a temporary folder when it names none.
    """
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_KEY, base)
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or query name that no earlier call has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
