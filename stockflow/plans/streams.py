"""The streaming jobs run to completion over the landed tables of a state folder.

Each job streams the landed Parquet table, runs until every available file is
processed (``availableNow``) and returns the table it maintains.  Progress and
output live in a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.common import run_timestamp, tables
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import read_state, table_path
from stockflow.plans.intake import FEED_TYPED_CTE
from stockflow.plans.stock import SUPPLIER_RESTOCK_SQL
from stockflow.session import work_path
from stockflow.sources import schemas as S
from stockflow.streaming import jobs as J
from stockflow.streaming.sources import batches_before, landed_stream, latest_batch


def _table_stream(spark: SparkSession, state_dir: str, name: str, schema, files_per_trigger: int | None) -> DataFrame:
    """Stream a landed table: a folder of Parquet files, or one Parquet file."""
    path = table_path(state_dir, name)
    if SN.is_directory(spark, path):
        return landed_stream(spark, path, "*.parquet", schema, files_per_trigger)
    return landed_stream(spark, state_dir, f"{name}.parquet", schema, files_per_trigger)


def order_stream(spark: SparkSession, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, state_dir, "order_feed", S.ORDER_FEED, files_per_trigger)


def receipt_stream(spark: SparkSession, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, state_dir, "supplier_feed", S.SUPPLIER_FEED, files_per_trigger)


def stream_stage_order_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stage landed order lines continuously, each (file, line) exactly once."""
    run = work_path(spark, "stream-stage")
    J._run(J.start_stage_order_feed(order_stream(spark, state_dir), f"{run}/staged", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/staged").select(J.STAGED_STREAM_COLUMNS)


def stream_daily_value_with_lateness(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily order value by purchase day, closing each day seven days after it ends."""
    run = work_path(spark, "stream-daily")
    J._run(J.start_daily_value(order_stream(spark, state_dir), f"{run}/daily", f"{run}/checkpoint"))
    return J.daily_value(spark, f"{run}/daily")


def stream_load_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored customers plus those registered file by file from the order stream."""
    stored, = tables(spark, state_dir, "customer_book")
    run = work_path(spark, "stream-customers")
    J._run(J.start_load_customers(order_stream(spark, state_dir), stored, f"{run}/new", f"{run}/checkpoint"))
    new = latest_batch(spark, f"{run}/new")
    if new is None:
        return stored
    return stored.unionByName(spark.read.parquet(f"{run}/new").drop("batch_id").select(stored.columns))


def stream_restock_by_file(spark: SparkSession, state_dir: str) -> DataFrame:
    """Products after applying each landed receipt file once."""
    products, = tables(spark, state_dir, "product_stock")
    run = work_path(spark, "stream-restock")
    J._run(J.start_restock(receipt_stream(spark, state_dir), products, run, f"{run}/checkpoint"))
    latest = latest_batch(spark, f"{run}/products")
    return products if latest is None else latest.select("sku", "name", "stock")


def stream_process_by_file(spark: SparkSession, state_dir: str, run_ts: str | None = None, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Process the landed files of marketplace and partners as one batch each, in landing order.

    Returns the orders after the last file.  A later call with the same ``out_dir``
    takes in what has landed since and continues from the last committed state.
    """
    run = out_dir or work_path(spark, "stream-batches")
    for feed in ("order_feed", "partner_feed"):
        stream = _table_stream(spark, state_dir, feed, S.ORDER_FEED, files_per_trigger)
        J._run(J.start_landing(stream, f"{run}/landed/{feed}", f"{run}/checkpoint/{feed}"))
    landed = [batches_before(spark, f"{run}/landed/{feed}", 2 ** 62, S.ORDER_FEED).select(S.ORDER_FEED.fieldNames())
              for feed in ("order_feed", "partner_feed")]
    final = J.process_landed_files(landed[0].unionByName(landed[1]), read_state(spark, state_dir), run_timestamp(run_ts), run)
    return final.orders.select("order_id", "customer_cpf", "purchased_at", "total_value", "status")


# The final tables the streams converge to, as DuckDB SQL over the landed tables.
STREAM_STAGE_ORDER_FEED_SQL = """
SELECT DISTINCT file_name, line_no, landed_at, order_id, order_item_id, purchase_date,
       replace(replace(cpf, '.', ''), '-', '') AS cpf, sku, product_name,
       replace(quantity_purchased, ',', '.') AS quantity_purchased, replace(item_price, ',', '.') AS item_price
FROM order_feed
"""

STREAM_DAILY_VALUE_WITH_LATENESS_SQL = "WITH " + FEED_TYPED_CTE + """,
landed AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1),
dated AS (SELECT *, CAST(ts AS DATE) AS day,
                 landed_at <= CAST(CAST(ts AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AS on_time
          FROM landed WHERE ts IS NOT NULL)
SELECT day, count(*) FILTER (WHERE on_time) AS lines,
       CAST(sum(TRY_CAST(round(q * p, 2) AS DECIMAL(28,2))) FILTER (WHERE on_time) AS DECIMAL(38,2)) AS value,
       count(*) FILTER (WHERE NOT on_time) AS dropped_late
FROM dated GROUP BY day HAVING count(*) FILTER (WHERE on_time) > 0
"""

STREAM_LOAD_CUSTOMERS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no, landed_at, replace(replace(cpf, '.', ''), '-', '') AS cpf,
         buyer_name, buyer_email, buyer_phone_number
  FROM order_feed),
firsts AS (
  SELECT cpf, min({'l': landed_at, 'f': file_name, 'n0': buyer_name IS NOT NULL, 'n': buyer_name,
                   'e0': buyer_email IS NOT NULL, 'e': buyer_email,
                   'p0': buyer_phone_number IS NOT NULL, 'p': buyer_phone_number}) AS r
  FROM lines WHERE cpf <> '' AND cpf NOT IN (SELECT cpf FROM customer_book) GROUP BY cpf)
SELECT cpf, name, email, phone FROM customer_book
UNION ALL
SELECT cpf, r.n, r.e, r.p FROM firsts
"""

STREAM_RESTOCK_BY_FILE_SQL = SUPPLIER_RESTOCK_SQL
