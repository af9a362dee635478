"""Versioned snapshots of the six stored tables.

A snapshot folder holds a folder for each attempt to write it: Parquet folders
with rows and, written last, a ``manifest`` table that lists the folders of every
table with their row counts.  Readers take the attempt that has a finished
manifest, so a half-written one is never seen and never in the way of the next.

A table that has only grown keeps the folders it had, and the snapshot writes just
its new rows.  So a batch costs what it adds, not what was stored before, and the
folders of earlier snapshots must stay.  After ``MOST_FOLDERS`` additions a table
is written whole again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources import schemas as S
from stockflow.sources.tables import Growth, State

MANIFEST = "manifest"
MOST_FOLDERS = 20


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _committed_attempt(spark: SparkSession, snapshot_dir: str) -> str | None:
    p, fs = _path(spark, snapshot_dir)
    if not fs.exists(p):
        return None
    attempts = sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())
    return next((a for a in attempts if exists(spark, f"{a}/{MANIFEST}/_SUCCESS")), None)


def is_committed(spark: SparkSession, snapshot_dir: str) -> bool:
    return _committed_attempt(spark, snapshot_dir) is not None


def new_version_dir(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _write(df: DataFrame, folder: str) -> tuple[str, int]:
    df.write.mode("errorifexists").parquet(folder)
    return folder, df.sparkSession.read.parquet(folder).count()


@dataclass(frozen=True)
class Staged:
    """Tables written for a snapshot that no reader sees before ``commit``."""

    attempt: str
    parts: list[tuple[str, str, int]]   # table, folder, rows


def stage(state: State, snapshot_dir: str, whole: bool = False) -> Staged:
    """Write what ``state`` needs into a new attempt in ``snapshot_dir``, which must not be committed.

    With ``whole`` the snapshot holds every row itself.
    """
    spark = state.customers.sparkSession
    if is_committed(spark, snapshot_dir):
        raise FileExistsError(f"snapshot is already committed: {snapshot_dir}")
    attempt = f"{snapshot_dir}/attempt-{uuid.uuid4().hex[:12]}"
    parts = []
    for logical, df in state.items():
        target, grown = f"{attempt}/{logical}", state.growth.get(logical)
        if whole or grown is None or len(grown.folders) > MOST_FOLDERS:
            parts.append((logical, *_write(df, target)))
            continue
        parts += [(logical, folder, spark.read.parquet(folder).count()) for folder in grown.folders]
        if grown.added:
            parts.append((logical, *_write(reduce(DataFrame.unionByName, grown.added), target)))
    return Staged(attempt, parts)


def commit(spark: SparkSession, staged: Staged) -> DataFrame:
    """Let readers see the staged tables.  Returns (table_name, row_count)."""
    manifest = spark.createDataFrame(staged.parts, "table_name string, folder string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{staged.attempt}/{MANIFEST}")
    return spark.read.parquet(f"{staged.attempt}/{MANIFEST}").groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def discard(spark: SparkSession, staged: Staged) -> None:
    """Remove tables that were staged and are not wanted."""
    path, fs = _path(spark, staged.attempt)
    fs.delete(path, True)


def publish(state: State, snapshot_dir: str, whole: bool = False) -> DataFrame:
    """Stage and commit the six tables.  Returns (table_name, row_count)."""
    return commit(state.customers.sparkSession, stage(state, snapshot_dir, whole))


def _state(spark: SparkSession, parts: list[tuple[str, str, int]]) -> State:
    tables, growth = {}, {}
    for logical, stored in S.STATE_TABLES.items():
        folders = sorted(folder for name, folder, _ in parts if name == logical)
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.STORED_TABLES[stored][0].fields]
        # Folders can differ in their types, as the first may come from elsewhere.
        tables[logical] = reduce(DataFrame.unionByName, [spark.read.parquet(f).select(typed) for f in folders])
        growth[logical] = Growth(tuple(folders))
    return State(**tables, growth=growth)


def read_staged(spark: SparkSession, staged: Staged) -> State:
    return _state(spark, staged.parts)


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> State:
    """The six tables of a committed snapshot, with their declared schemas."""
    attempt = _committed_attempt(spark, snapshot_dir)
    if attempt is None:
        raise FileNotFoundError(f"no committed snapshot in {snapshot_dir}")
    return _state(spark, [tuple(r) for r in spark.read.parquet(f"{attempt}/{MANIFEST}").collect()])


def newest_rows(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """The rows that a committed snapshot wrote itself for a table: those its job added, or all if it replaced the table."""
    fields = S.STORED_TABLES[S.STATE_TABLES[table]][0].fields
    rows = spark.read.parquet(f"{_committed_attempt(spark, snapshot_dir)}/{table}")
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    p, fs = _path(spark, root)
    if not fs.exists(p):
        return None
    versions = sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())
    for v in reversed(versions):
        if is_committed(spark, v):
            return v
    return None
