"""Cleaning and parsing of landed text.

Every function returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.sources import schemas as S

# Patterns end with \z, as $ would also match before a final line break.
# A readable feed number after comma clean-up: optional spaces, optional sign,
# digits, optionally a point and one to eight digits, optional spaces.
FEED_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]{1,8})? *\z"
# A readable supplier quantity: as above, but any number of decimals.
RECEIPT_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
# Purchase dates: a bare ISO date, or an ISO date and time with up to six digits of a second's fraction.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Exactly eleven ASCII digits: a well-formed taxpayer number after clean-up.
CPF_DIGITS_PATTERN = r"^[0-9]{11}\z"

# Parse types: exact enough that a stored value never loses a digit and the
# product of quantity and price, decimal(38,16), is exact.
QUANTITY_PARSE = T.DecimalType(16, 8)
PRICE_PARSE = T.DecimalType(21, 8)
RECEIPT_PARSE = T.DecimalType(30, 8)

# Size limits of the stored numbers: decimal(10,2) and decimal(15,2).
QUANTITY_LIMIT = 10 ** 8
PRICE_LIMIT = 10 ** 13


def strip_cpf(col: Column) -> Column:
    """Remove every '.' and '-' from a taxpayer number; nothing else changes."""
    return F.translate(col, ".-", "")


def decimal_comma(col: Column) -> Column:
    """Turn every decimal comma into a point (thousands separators are not handled)."""
    return F.translate(col, ",", ".")


def is_feed_number(col: Column) -> Column:
    """True when cleaned feed text is a readable number; null for null text."""
    return col.rlike(FEED_NUMBER_PATTERN)


def is_receipt_number(col: Column) -> Column:
    return col.rlike(RECEIPT_NUMBER_PATTERN)


def parse_number(col: Column, dtype: T.DecimalType, pattern: str = FEED_NUMBER_PATTERN) -> Column:
    """Exact decimal of readable text, null when unreadable or too large for ``dtype``."""
    return F.when(col.rlike(pattern), F.trim(col).try_cast(dtype))


def round_to(col: Column, dtype: T.DecimalType) -> Column:
    """Round half away from zero to the scale of ``dtype``; null if it does not fit."""
    return F.round(col, dtype.scale).try_cast(dtype)


def exact_product(a: Column, b: Column, dtype: T.DecimalType) -> Column:
    """The product of two decimal(38,8) numbers, rounded once to ``dtype``; null if it does not fit.

    The full product can need more digits than a decimal has, so whole and
    fractional parts are multiplied apart: only parts below 2 are rounded.
    """
    whole = lambda c: F.floor(F.abs(c)).try_cast(T.DecimalType(27, 0))
    part = lambda c: (F.abs(c) % 1).cast(T.DecimalType(8, 8))
    mixed = whole(a) * part(b) + whole(b) * part(a)
    units = (F.try_multiply(whole(a), whole(b)).try_cast(T.DecimalType(27, 0))
             + F.floor(mixed).try_cast(T.DecimalType(27, 0)))
    size = units + F.round(part(mixed) + part(a) * part(b), dtype.scale)
    return F.when(F.signum(a) * F.signum(b) < 0, -size).otherwise(size).try_cast(dtype)


def parse_purchase_time(col: Column) -> Column:
    """yyyy-MM-dd as midnight, yyyy-MM-ddTHH:mm:ss[.ffffff] as that time, anything else null."""
    well_formed = col.rlike(DATE_PATTERN) | col.rlike(DATETIME_PATTERN)
    return F.when(well_formed, col.try_cast(T.TimestampNTZType()))


def placeholder_name(sku: Column) -> Column:
    """Name given to a product first registered by a supplier receipt."""
    return F.concat(F.lit(S.PLACEHOLDER_NAME_PREFIX), sku)
