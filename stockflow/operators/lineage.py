"""Lineage cuts for iterative plans.

Iterative jobs (allocation rounds, label propagation) would otherwise grow
their logical plan every round.  The rows are written as Parquet into a
fresh folder under the shared checkpoint folder (``spark.checkpoint.dir``)
and read back: one job computes them once, a lost executor never forces the
history to be recomputed, and the optimizer sees real file sizes when it
chooses join strategies for the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockflow.session import work_path


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` in the shared work folder and return a DataFrame reading it."""
    path = work_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
