"""Whole batches (the demo scenario, resumption, deletion) and streaming restarts."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from stockflow.sources import schemas as S
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import read_state
from stockflow.streaming import jobs as J
from stockflow.streaming.sources import landed_stream
from tests.builders import d, feed_row, lines, orders, stock, write_state

# Invented demo batch: four one-line orders, three customers, one unknown sku.
DEMO_FEED = [
    feed_row(line_no=2, order_id="moved_1", order_item_id="it1", purchase_date="2026-04-21", cpf="111.111.111-11",
             buyer_name="Ana", sku="shirt", product_name="Shirt", quantity_purchased="3", item_price="50,00"),
    feed_row(line_no=3, order_id="pending_1", order_item_id="it2", purchase_date="2026-04-21", cpf="222.222.222-22",
             buyer_name="Bia", sku="phone", product_name="Phone", quantity_purchased="20", item_price="1500,00"),
    feed_row(line_no=4, order_id="moved_2", order_item_id="it3", purchase_date="2026-04-21", cpf="111.111.111-11",
             buyer_name="Ana", sku="game", product_name="Game", quantity_purchased="5", item_price="100,00"),
    feed_row(line_no=5, order_id="pending_2", order_item_id="it4", purchase_date="2026-04-21", cpf="333.333.333-33",
             buyer_name="Caio", sku="keyboard", product_name="Keyboard", quantity_purchased="2", item_price="80,00"),
]
DEMO_SEED = [("shirt", "Shirt", d(10)), ("game", "Game", d(5)), ("phone", "Phone", d(10))]
DEMO_RECEIPTS = [("r.csv", 2, dt.datetime(2026, 4, 22), "phone", "15"),
                 ("r.csv", 3, dt.datetime(2026, 4, 22), "keyboard", "10"),
                 ("r.csv", 4, dt.datetime(2026, 4, 22), "shirt", "5")]


def _landing(spark, folder, rows_by_file, schema=S.ORDER_FEED):
    os.makedirs(folder, exist_ok=True)
    for k, (name, rows) in enumerate(rows_by_file):
        df = spark.createDataFrame(rows, schema)
        tmp = os.path.join(folder, f"_tmp{k}")
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"order_feed-{k:03d}.parquet"))
        t = 1_700_000_000 + k
        os.utime(os.path.join(folder, f"order_feed-{k:03d}.parquet"), (t, t))


def test_staging_stream_survives_a_restart(spark, tmp_path):
    def day(n):
        return dt.datetime(2026, 1, n)
    files = [("a.csv", [feed_row("a.csv", i, day(1), order_id=f"A{i}", cpf="1.2-3") for i in range(2, 6)]),
             ("b.csv", [feed_row("b.csv", i, day(2), order_id=f"B{i}") for i in range(2, 4)]),
             # a.csv ingested again: adds nothing
             ("a.csv", [feed_row("a.csv", i, day(1), order_id=f"A{i}", cpf="1.2-3") for i in range(2, 6)]),
             ("c.csv", [feed_row("c.csv", 2, day(3), order_id="C2")])]
    landing = str(tmp_path / "landing")
    _landing(spark, landing, files)
    stopped, whole = str(tmp_path / "stopped"), str(tmp_path / "whole")
    # First run handles one file and stops; the restart picks up the rest.
    first = J.start_stage_order_feed(landed_stream(spark, landing, "order_feed-*.parquet", S.ORDER_FEED, 1),
                                     f"{stopped}/out", f"{stopped}/ck", available_now=False)
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in first.recentProgress) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    J._run(J.start_stage_order_feed(landed_stream(spark, landing, "order_feed-*.parquet", S.ORDER_FEED, 1),
                                    f"{stopped}/out", f"{stopped}/ck"))
    J._run(J.start_stage_order_feed(landed_stream(spark, landing, "order_feed-*.parquet", S.ORDER_FEED),
                                    f"{whole}/out", f"{whole}/ck"))
    a = spark.read.parquet(f"{stopped}/out").drop("batch_id")
    b = spark.read.parquet(f"{whole}/out").drop("batch_id")
    assert a.count() == 7 and a.select("file_name", "line_no").distinct().count() == 7
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert {r.cpf for r in a.filter(F.col("file_name") == "a.csv").collect()} == {"123"}


def test_customer_stream_lets_the_first_file_decide(spark, tmp_path):
    # Made-up buyers: the later file names cpf 1 with a smaller name, which must not win.
    files = [("a.csv", [feed_row("a.csv", 2, dt.datetime(2026, 1, 1), cpf="1", buyer_name="Zed"),
                        feed_row("a.csv", 3, dt.datetime(2026, 1, 1), cpf="1", buyer_name="Yan")]),
             ("b.csv", [feed_row("b.csv", 2, dt.datetime(2026, 1, 2), cpf="1", buyer_name="Ana"),
                        feed_row("b.csv", 3, dt.datetime(2026, 1, 2), cpf="2.-", buyer_name="Bia"),
                        feed_row("b.csv", 4, dt.datetime(2026, 1, 2), cpf="9", buyer_name="New")])]
    landing = str(tmp_path / "landing")
    _landing(spark, landing, files)
    stored = spark.createDataFrame([("9", "Stored", None, None)], S.CUSTOMERS)
    out = str(tmp_path / "out")
    J._run(J.start_load_customers(landed_stream(spark, landing, "order_feed-*.parquet", S.ORDER_FEED, 1),
                                  stored, out, str(tmp_path / "ck")))
    new = {r.cpf: r.name for r in spark.read.parquet(out).collect()}
    assert new == {"1": "Yan", "2": "Bia"}


def test_receipt_stream_applies_each_file_once(spark, tmp_path):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    f1 = [("r1.csv", 2, t1, "A", "5"), ("r1.csv", 3, t1, "A", "3"), ("r1.csv", 4, t1, "N", "2")]
    f2 = [("r2.csv", 2, t2, "A", "1"), ("r2.csv", 3, t2, "N", "1,5"), ("r2.csv", 4, t2, "N", "4")]
    landing = str(tmp_path / "landing")
    _landing(spark, landing, [("r1", f1), ("r2", f2), ("r1 again", f1)], S.SUPPLIER_FEED)
    products = spark.createDataFrame([("A", "a", d(1))], S.PRODUCTS)
    run = str(tmp_path / "run")
    J._run(J.start_restock(landed_stream(spark, landing, "order_feed-*.parquet", S.SUPPLIER_FEED, 1),
                           products, run, str(tmp_path / "ck")))
    from stockflow.streaming.sources import latest_batch
    got = {r.sku: (r.name, r.stock) for r in latest_batch(spark, f"{run}/products").collect()}
    assert got == {"A": ("a", d(5)), "N": ("Produto N", d(6))}
    assert [r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["unreadable quantity"]


def test_streams_keep_lines_of_older_and_of_split_files(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, n)
    row = lambda f, n, t: feed_row(f, n, day(t), order_id=f"{f}{n}", purchase_date="2026-01-01", quantity_purchased="1", item_price="2")
    # The file landed first arrives last, and b.csv comes in two parts.
    files = [("b1", [row("b.csv", 2, 9)]), ("c", [row("c.csv", 2, 8)]), ("b2", [row("b.csv", 3, 9), row("b.csv", 2, 9)]),
             ("a", [row("a.csv", 2, 1), row("a.csv", 3, 1)])]
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    _landing(spark, landing, files)
    stream = lambda: landed_stream(spark, landing, "order_feed-*.parquet", S.ORDER_FEED, 1)
    J._run(J.start_stage_order_feed(stream(), f"{run}/out", f"{run}/ck"))
    assert sorted((r.file_name, r.line_no) for r in spark.read.parquet(f"{run}/out").collect()) == [
        ("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    J._run(J.start_daily_value(stream(), f"{run}/daily", f"{run}/ck2"))
    assert [(r.lines, r.value, r.dropped_late) for r in J.daily_value(spark, f"{run}/daily").collect()] == [(5, d(10), 0)]


def test_receipt_file_in_two_parts_credits_its_smallest_quantity(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    _landing(spark, landing, [("p1", [("r.csv", 2, t, "A", "5")]), ("p2", [("r.csv", 3, t, "A", "3"), ("r.csv", 4, t, "B", "7")])],
             S.SUPPLIER_FEED)
    products = spark.createDataFrame([("A", "a", d(1)), ("B", "b", d(1))], S.PRODUCTS)
    J._run(J.start_restock(landed_stream(spark, landing, "order_feed-*.parquet", S.SUPPLIER_FEED, 1), products, run, str(tmp_path / "ck")))
    from stockflow.streaming.sources import latest_batch
    assert {r.sku: r.stock for r in latest_batch(spark, f"{run}/products").collect()} == {"A": d(4), "B": d(8)}


def test_a_half_written_snapshot_does_not_stop_the_next_attempt(spark, tmp_path):
    state = read_state(spark, write_state(spark, str(tmp_path / "in"), product_stock=stock(A=6)))
    target = str(tmp_path / "snap")
    state.products.write.parquet(f"{target}/attempt-0/products")  # what a stopped run leaves
    assert not SN.is_committed(spark, target)
    SN.publish(state, target)
    assert SN.read_snapshot(spark, target).products.count() == 1


def test_a_file_split_over_micro_batches_counts_as_a_whole(spark, tmp_path):
    """The second part of a file holds an invalid line, which must stop the first part too; another file lands later."""
    from stockflow.plans import streams as PS

    row = lambda file, n, **v: feed_row(file_name=file, line_no=n, order_id=f"{file}-{n}", order_item_id=f"{file}-{n}", sku="A",
                                        **({"quantity_purchased": "1", "item_price": "2", "cpf": "1"} | v))
    bad, good = [row("bad", n) for n in (2, 3)] + [row("bad", 4, item_price="x")], [row("good", n) for n in (2, 3, 4)]
    folder = write_state(spark, str(tmp_path / "in"), product_stock=[("A", "a", d(4))],
                         partner_feed=[row("partner", 2), row("nobody", 2), row("nobody", 3, cpf=".-")])
    for part in (bad[:2] + good[:1], bad[2:] + good[1:]):
        spark.createDataFrame(part, S.ORDER_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/order_feed.parquet")
    run = str(tmp_path / "run")
    got = PS.stream_process_by_file(spark, folder, out_dir=run, files_per_trigger=1)
    assert {r.order_id: r.status for r in got.collect()} == {f"{o}": "PROCESSADO" for o in ("good-2", "good-3", "good-4", "partner-2")}
    spark.createDataFrame([row("later", 2)], S.ORDER_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/order_feed.parquet")
    again = {r.order_id: r.status for r in PS.stream_process_by_file(spark, folder, out_dir=run).collect()}
    assert len(again) == 5 and again["later-2"] == "PENDENTE_COMPRA"
