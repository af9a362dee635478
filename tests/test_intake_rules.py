"""Feed cleaning, typing, validation and the insert-if-absent loads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stockflow.operators import intake as I
from stockflow.sources import schemas as S
from tests.builders import feed_row


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), S.ORDER_FEED)


def good(n=2, **over):
    base = dict(order_id="P1", order_item_id=f"P1-{n}", purchase_date="2026-04-21", cpf="123.456.789-00",
                sku="A", quantity_purchased="2", item_price="10,00", buyer_name="Ana", buyer_email="a@x", buyer_phone_number="1")
    base.update(over)
    return feed_row(line_no=n, **base)


def rules(spark, *rows):
    v = I.line_violations(I.one_per_landing(I.clean_order_feed(feed(spark, *rows)))).collect()
    return sorted((r.line_no, r.rule, r.column_name) for r in v)


def test_cleaning_keeps_text_and_empty_strings(spark):
    row = I.clean_order_feed(feed(spark, good(cpf=" 1.2-3/4", quantity_purchased="1,5", item_price=""))).first()
    assert (row.cpf, row.quantity_purchased, row.item_price) == (" 123/4", "1.5", "")
    row = I.clean_order_feed(feed(spark, good(cpf=".-"))).first()
    assert row.cpf == ""


def test_number_rules(spark):
    got = rules(spark, good(2, item_price="1.500,00"), good(3, quantity_purchased="NaN"), good(4, item_price="R$ 84,09"),
                good(5, quantity_purchased=""), good(6, quantity_purchased="1.123456789"), good(7, item_price=" +84,09 "))
    assert got == [(2, "number", "item_price"), (3, "number", "quantity_purchased"), (4, "number", "item_price"),
                   (5, "number", "quantity_purchased"), (6, "number", "quantity_purchased")]


def test_thousands_point_is_a_decimal_point(spark):
    typed = I.typed_lines(I.clean_order_feed(feed(spark, good(item_price="1.500")))).first()
    assert typed.unit_price == Decimal("1.50")


def test_range_missing_date_and_length_rules(spark):
    got = rules(spark, good(2, quantity_purchased="100000000"), good(3, quantity_purchased="99999999.994"),
                good(4, sku=None), good(5, purchase_date="21/04/2026"), good(6, purchase_date="2026-02-30"),
                good(7, sku="S" * 51), good(8, cpf="1" * 21), good(9, purchase_date="2026-04-21T10:11:12"))
    assert got == [(2, "range", "quantity_purchased"), (4, "missing", "sku"), (5, "date", "purchase_date"),
                   (6, "date", "purchase_date"), (7, "length", "sku"), (8, "length", "cpf")]


def test_typed_values_round_half_away_from_zero(spark):
    typed = I.typed_lines(I.clean_order_feed(feed(spark, good(quantity_purchased="3", item_price="0,335"),
                                                  good(3, quantity_purchased="-0,005", purchase_date="2026-04-21T10:11:12")))).collect()
    first, second = sorted(typed, key=lambda r: r.line_no)
    assert (first.unit_price, first.line_value) == (Decimal("0.34"), Decimal("1.01"))
    assert first.purchased_at == dt.datetime(2026, 4, 21)
    assert second.quantity == Decimal("-0.01")
    assert second.purchased_at == dt.datetime(2026, 4, 21, 10, 11, 12)


def test_only_lines_that_landed_repeatedly_are_moved(spark):
    rows = [good(n) for n in range(2, 42)] + [good(7), good(7), ("", *good(8)[1:]), ("", *good(8)[1:])]
    lines = feed(spark, *rows).withColumn("file_name", F.nullif("file_name", F.lit(""))).repartition(4).withColumn("part", F.spark_partition_id()).localCheckpoint()
    found = I.one_per_landing_in_place(lines).withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.file_name or "", r.line_no) for r in found) == sorted([("f1.csv", n) for n in range(2, 42)] + [("", 8)])
    assert all(r.part == r.now for r in found if r.line_no not in (7, 8))
