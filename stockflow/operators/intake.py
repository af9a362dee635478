"""Landed order lines: staging, typing and validation.

A landed line is text bound by position.  Staging only cleans three columns;
typing turns text into the stored types; validation lists every rule a line
breaks, so a batch can be refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions import text as X
from stockflow.operators.lineage import cut_lineage
from stockflow.sources import schemas as S

LANDING_KEY = ["file_name", "line_no"]

# Text limits a landed line must respect to fit the stored tables (characters).
FEED_LENGTH_LIMITS = (
    ("order_id", 50), ("order_item_id", 50), ("sku", 50), ("cpf", 20),
    ("buyer_name", 150), ("buyer_email", 150), ("product_name", 150), ("buyer_phone_number", 50),
)
# Columns a stored order line cannot do without.
FEED_REQUIRED = ("order_id", "order_item_id", "sku", "quantity_purchased", "item_price")

# Landed columns that no rule and no stored table needs.
FEED_UNUSED = ("payments_date", "upc", "currency", "ship_service_level", "ship_address_1", "ship_address_2", "ship_address_3",
               "ship_city", "ship_state", "ship_postal_code", "ship_country")

WIDE_NUMBER = T.DecimalType(38, 8)


def clean_order_feed(feed: DataFrame) -> DataFrame:
    """Staging clean-up: cpf loses '.' and '-', quantity and price get a decimal point.

    Everything stays text; empty strings stay apart from nulls.
    """
    return feed.withColumns({
        "cpf": X.strip_cpf(F.col("cpf")),
        "quantity_purchased": X.decimal_comma(F.col("quantity_purchased")),
        "item_price": X.decimal_comma(F.col("item_price")),
    })


def one_per_landing(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file ingested twice adds nothing.

    Rows sharing that key are copies of one landed line, so any of them will do;
    the aggregation is partial per task, so no key can overload a reducer.
    """
    return feed.dropDuplicates(LANDING_KEY)


def one_per_landing_in_place(feed: DataFrame) -> DataFrame:
    """The same rows as ``one_per_landing``, for a long stored feed: only lines that landed repeatedly are shuffled.

    Runs a job to find them, so it can't be part of a streaming plan.
    """
    repeated = cut_lineage(feed.groupBy(*LANDING_KEY).count().filter("count > 1")
                           .select(*[F.col(c).alias(f"_{c}") for c in LANDING_KEY]), "repeated-landings")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LANDING_KEY]
    return feed.join(repeated, same, "left_anti").unionByName(one_per_landing(feed.join(repeated, same, "left_semi")))


def typed_lines(cleaned: DataFrame) -> DataFrame:
    """Typed view of cleaned lines.

    quantity and unit_price are rounded half away from zero to cents (null if
    unreadable or too large); line_value is the exact product of the unrounded
    numbers, rounded once, also where one of them is too large to store.  ``_q`` and ``_p`` keep the exact numbers for totals.
    """
    q = X.parse_number(F.col("quantity_purchased"), X.QUANTITY_PARSE)
    p = X.parse_number(F.col("item_price"), X.PRICE_PARSE)
    return cleaned.withColumns({
        "customer_cpf": F.col("cpf"),
        "purchased_at": X.parse_purchase_time(F.col("purchase_date")),
        "_q": q,
        "_p": p,
    }).withColumns({
        "quantity": X.round_to(F.col("_q"), S.QUANTITY),
        "unit_price": X.round_to(F.col("_p"), S.MONEY),
        "line_value": X.exact_product(X.parse_number(F.col("quantity_purchased"), WIDE_NUMBER),
                                      X.parse_number(F.col("item_price"), WIDE_NUMBER), T.DecimalType(28, 2)),
    })


def _rule(condition: Column, rule: str, column: str) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _out_of_range(text: Column, limit: int) -> Column:
    wide = F.trim(text).try_cast(WIDE_NUMBER)
    return X.is_feed_number(text) & (wide.isNull() | (F.abs(F.round(wide, 2)) >= F.lit(limit)))


def broken_rules() -> Column:
    """An array of (rule, column_name): the rules a cleaned line breaks.

    Rules: 'missing' (required column null), 'number' (unreadable quantity or
    price), 'range' (too large for the stored decimals), 'date' (purchase date
    not yyyy-MM-dd or yyyy-MM-ddTHH:mm:ss[.ffffff], or no such day) and 'length' (text
    longer than the stored column).
    """
    checks = [_rule(F.col(c).isNull(), "missing", c) for c in FEED_REQUIRED]
    for c in ("quantity_purchased", "item_price"):
        checks.append(_rule(F.col(c).isNotNull() & ~X.is_feed_number(F.col(c)), "number", c))
    checks.append(_rule(F.coalesce(_out_of_range(F.col("quantity_purchased"), X.QUANTITY_LIMIT), F.lit(False)),
                        "range", "quantity_purchased"))
    checks.append(_rule(F.coalesce(_out_of_range(F.col("item_price"), X.PRICE_LIMIT), F.lit(False)),
                        "range", "item_price"))
    checks.append(_rule(F.col("purchase_date").isNotNull() & X.parse_purchase_time(F.col("purchase_date")).isNull(),
                        "date", "purchase_date"))
    for c, limit in FEED_LENGTH_LIMITS:
        checks.append(_rule(F.coalesce(F.length(c) > limit, F.lit(False)), "length", c))
    # Unlike a filter with a lambda, this is compiled together with the checks.
    return F.array_except(F.array(*checks), F.array(F.lit(None).cast("struct<rule:string,column_name:string>")))


def line_violations(cleaned: DataFrame, found: Column | None = None) -> DataFrame:
    """(file_name, line_no, order_id, rule, column_name) for each rule a cleaned line breaks.  One pass, no shuffle.

    ``found`` names a column that has the ``broken_rules`` already.
    """
    return (cleaned.select(*LANDING_KEY, "order_id", F.explode(broken_rules() if found is None else found).alias("v"))
            .select(*LANDING_KEY, "order_id", "v.rule", "v.column_name"))


def usable_lines(cleaned: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Lines of orders none of whose lines breaks a rule (one per landing key)."""
    if violations is None:
        violations = line_violations(cleaned)
    bad_orders = violations.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    return (cleaned.filter(F.col("order_id").isNotNull())
            .join(bad_orders, "order_id", "left_anti"))
