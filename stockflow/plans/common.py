"""Shared helpers of the runnable jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import own_run, work_path
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import State, read_table

# Run time stamped on ledger and request rows when the caller gives none, so
# that a rerun over the same tables reproduces the same rows.
DEFAULT_RUN_TS = "2026-07-01 00:00:00"


def run_timestamp(run_ts: str | None) -> Column:
    """The batch's audit time: one literal for every row of the run."""
    return F.lit(run_ts or DEFAULT_RUN_TS).cast("timestamp_ntz")


def tables(spark: SparkSession, state_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, state_dir, n) for n in names]


def written(spark: SparkSession, purpose: str, make: Callable[[], DataFrame], out_dir: str | None = None) -> DataFrame:
    """Write the table that ``make`` builds, remove the intermediate data and return the table as stored."""
    target = out_dir or work_path(spark, purpose)
    with own_run(spark, f"{purpose}-run"):
        make().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def published(spark: SparkSession, purpose: str, make: Callable[[], State], out_dir: str | None = None) -> str:
    """Publish the state that ``make`` builds, remove the intermediate data and return the snapshot's folder."""
    target = f"{out_dir or work_path(spark, purpose)}/state"
    with own_run(spark, f"{purpose}-run"):
        SN.publish(make(), target)
    return target
