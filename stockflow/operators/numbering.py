"""Dense, gap-free row numbers in a global sort order, without a one-task window.

``row_number()`` over an unpartitioned window pulls every row into a single
task.  Here the rows are range-partitioned and sorted in parallel; each
partition counts its rows, the (few) partition counts become offsets, and a
row's number is its partition's offset plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.lineage import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str, start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Append ``name`` = start + 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is reproducible when a task is retried.  ``start`` may be a
    literal or a one-row scalar column such as a stored maximum id.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Freeze partition membership so the counts and the rows agree on retry.
    ranked = cut_lineage(ranked, "numbering")
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)) + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
