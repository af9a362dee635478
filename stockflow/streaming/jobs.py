"""Streaming feed jobs: staging, daily value with lateness, customer
registration and supplier restock, file by file as files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators import intake as I
from stockflow.operators import stock as ST
from stockflow.operators.filebatch import process_files
from stockflow.operators.lineage import cut_lineage
from stockflow.session import own_run
from stockflow.sources import schemas as S
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import State
from stockflow.streaming.sources import batches_before, latest_batch_before, write_batch

STAGED_STREAM_COLUMNS = ["file_name", "line_no", "landed_at", "order_id", "order_item_id", "purchase_date", "cpf",
                         "sku", "product_name", "quantity_purchased", "item_price"]

# A purchase day closes seven days after it ends; later lines are too late.
DAY_CLOSE_AFTER_DAYS = 8


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _new_lines(batch: DataFrame, sink: str, batch_id: int, key_type: str = "file_name string, line_no long, landed_on date") -> DataFrame:
    """The batch's landed lines that no earlier micro-batch wrote to ``sink``, each once.

    ``sink`` is partitioned by landing day, and copies of a line share theirs,
    so only the days of this batch are read.
    """
    lines = I.one_per_landing(batch).withColumn("landed_on", F.to_date("landed_at"))
    # As literals, the days select folders of the sink before anything is read.
    days = [row.landed_on for row in lines.select("landed_on").distinct().collect()]
    known = batches_before(batch.sparkSession, sink, batch_id, key_type).filter(F.col("landed_on").isin(days))
    return lines.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_stage_order_feed(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every landed line once to the Parquet table ``sink``, whenever it lands."""
    def stage(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(I.clean_order_feed(batch), sink, batch_id)
        write_batch(lines.select(*STAGED_STREAM_COLUMNS, "landed_on"), sink, batch_id, "landed_on")

    return _start(stream, stage, checkpoint, available_now)


def start_daily_value(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Add each micro-batch's new lines to the daily values; ``daily_value`` reads them.

    A line counts when it lands no later than seven days after its purchase
    day ends.  ``sink`` holds the keys of all lines and a row per day and batch.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        lines = cut_lineage(_new_lines(I.clean_order_feed(batch), f"{sink}/lines", batch_id), "stream-lines")
        typed = I.typed_lines(lines).filter(F.col("purchased_at").isNotNull())
        day = F.to_date("purchased_at")
        on_time = F.col("landed_at") <= F.date_add(day, DAY_CLOSE_AFTER_DAYS).cast("timestamp_ntz")
        days = typed.groupBy(day.alias("day")).agg(
            F.count(F.when(on_time, 1)).alias("lines"),
            F.sum(F.when(on_time, F.col("line_value"))).cast("decimal(38,2)").alias("value"),
            F.count(F.when(~on_time, 1)).alias("dropped_late"))
        write_batch(days, f"{sink}/days", batch_id)
        write_batch(lines.select("file_name", "line_no", "landed_on"), f"{sink}/lines", batch_id, "landed_on")

    return _start(stream, add, checkpoint)


def daily_value(spark: SparkSession, sink: str) -> DataFrame:
    """Per purchase day: lines landed in time, their value, and lines too late."""
    days = batches_before(spark, f"{sink}/days", 2 ** 62, "day date, lines long, value decimal(38,2), dropped_late long")
    return (days.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("value").cast("decimal(38,2)").alias("value"),
                                    F.sum("dropped_late").alias("dropped_late")).filter("lines > 0"))


def start_load_customers(stream: DataFrame, stored: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Register customers first seen in each micro-batch; the first file naming a
    cpf decides its record (smallest record within that file)."""
    def register(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = I.one_per_landing(I.clean_order_feed(batch)).filter(F.col("cpf").isNotNull() & (F.col("cpf") != ""))
        first = (lines.groupBy("cpf").agg(F.min(F.struct("landed_at", "file_name", "buyer_name", "buyer_email",
                                                         "buyer_phone_number")).alias("r"))
                 .select("cpf", F.col("r.buyer_name").alias("name"), F.col("r.buyer_email").alias("email"),
                         F.col("r.buyer_phone_number").alias("phone")))
        known = stored.select("cpf").unionByName(batches_before(spark, sink, batch_id, S.CUSTOMERS).select("cpf"))
        write_batch(first.join(known, "cpf", "left_anti"), sink, batch_id)

    return (stream.writeStream.foreachBatch(register).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_restock(stream: DataFrame, products: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Apply landed receipts: a new products version per micro-batch, and quarantined rows with their reason.

    Progress is kept by line.  When more lines of a file arrive, what the file
    credits is worked out again and only the difference is applied.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = f"{sink}/lines"
        columns = ["file_name", "line_no", "landed_at", "sku", "quantity_received"]
        kinds = "file_name string, line_no long, landed_at timestamp_ntz, sku string, quantity_received string, landed_on date"
        fresh = cut_lineage(_new_lines(batch, log, batch_id, kinds), "stream-receipts")
        earlier = (batches_before(spark, log, batch_id, kinds).select(columns)
                   .join(fresh.select("file_name").distinct(), "file_name", "left_semi"))
        before, _ = ST.applied_receipts(earlier)
        after, _ = ST.applied_receipts(earlier.unionByName(fresh.select(columns)))
        _, quarantine = ST.applied_receipts(fresh.select(columns))
        old = before.select("file_name", "sku", F.col("applied").alias("old"), F.lit(True).alias("known"))
        change = after.join(old, ["file_name", "sku"], "left").select(
            "file_name", "sku", F.when(F.col("known"), F.col("applied") - F.col("old")).otherwise(F.col("applied")).alias("applied"))
        current = latest_batch_before(spark, f"{sink}/products", batch_id)
        write_batch(quarantine, f"{sink}/quarantine", batch_id)
        write_batch(ST.credit(current if current is not None else products, change), f"{sink}/products", batch_id)
        write_batch(fresh.select(*columns, "landed_on"), log, batch_id, "landed_on")

    return _start(stream, apply, checkpoint)


def start_landing(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append every landed line once, as it is, to the Parquet table ``sink``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(_new_lines(batch, sink, batch_id), sink, batch_id, "landed_on")

    return _start(stream, land, checkpoint)


def process_landed_files(landed: DataFrame, stored: State, run_ts: Column, run_dir: str) -> State:
    """Process landed order files, each as one all-or-nothing batch in landing order, and commit them together.

    Called when the streams have taken in what there is, so a file whose lines came
    in several micro-batches is judged as a whole.  Each call takes the files that no
    committed call has processed and continues from the newest committed state; after
    a stop, the next call starts from there again.  Lines that land for a file after
    it was processed change nothing; they are kept in ``late``.
    """
    spark = landed.sparkSession
    previous = SN.latest_snapshot(spark, f"{run_dir}/state")
    number = int(previous.rsplit("/", 1)[1]) + 1 if previous else 0
    state = SN.read_snapshot(spark, previous) if previous else stored
    done = batches_before(spark, f"{run_dir}/files", number, "file_name string, landed_at timestamp_ntz")
    late = landed.join(done.select("file_name", F.col("landed_at").alias("until")), "file_name").filter("landed_at > until")
    fresh = landed.join(done.select("file_name"), "file_name", "left_anti")
    with own_run(spark, "landed-files-run"):
        result = process_files(state, fresh, run_ts)
        write_batch(result.files, f"{run_dir}/files", number)
        write_batch(result.violations, f"{run_dir}/quarantine", number)
        write_batch(late.drop("until"), f"{run_dir}/late", number)
        SN.publish(result.state, f"{run_dir}/state/{number:012d}")
    return SN.read_snapshot(spark, f"{run_dir}/state/{number:012d}")
