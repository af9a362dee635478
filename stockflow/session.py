"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming progress
need a folder every executor can reach.  That folder is the one the cluster
names in ``spark.checkpoint.dir``; it is only invented here when the session
runs in local mode and the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_LOCAL_DIR_KEY = "stockflow.local.workdir"
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stockflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs (ANSI casts, adaptive execution, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = spark.conf.get(_LOCAL_DIR_KEY, None) or tempfile.mkdtemp(prefix="stockflow-ckpt-")
        spark.conf.set(_LOCAL_DIR_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one purpose: in the folder of the current run, else under the shared checkpoint folder."""
    base = _run_folder.get() or os.path.join(ensure_checkpoint_dir(spark), "stockflow")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def own_run(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Keep everything that ``work_path`` names inside in one folder, and remove that folder at the end, also after a failure.

    Results must be written elsewhere before the run ends.
    """
    folder = work_path(spark, purpose)
    token = _run_folder.set(folder)
    try:
        yield
    finally:
        _run_folder.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
