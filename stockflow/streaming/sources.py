"""Streaming readers of landed files and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.sources import snapshots as SN

BATCH_COLUMN = "batch_id"


def landed_stream(spark: SparkSession, folder: str, glob: str, schema: StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, sink: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's rows under ``sink`` as partition ``batch_id`` (within ``partitions``).

    A replayed batch overwrites its own partition only, so the sink holds each
    batch once however often it is retried.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, BATCH_COLUMN).parquet(sink))


def batches_before(spark: SparkSession, sink: str, batch_id: int, schema: str | StructType) -> DataFrame:
    """Rows written by earlier micro-batches (empty before the first)."""
    if not SN.exists(spark, sink):
        return spark.createDataFrame([], schema)
    # With a declared schema a sink whose batches were all empty reads as an empty table.
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = spark.read.schema(StructType([*declared.fields, StructField(BATCH_COLUMN, LongType())])).parquet(sink)
    return rows.filter(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)


def latest_batch_before(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest micro-batch before ``batch_id``, or None."""
    if not SN.exists(spark, sink):
        return None
    rows = spark.read.parquet(sink).filter(F.col(BATCH_COLUMN) < batch_id)
    newest = rows.agg(F.max(BATCH_COLUMN).alias("m")).first()["m"]
    if newest is None:
        return None
    return rows.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def latest_batch(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_batch_before(spark, sink, 2 ** 62)
