"""Readers for stored and landed tables, and the immutable ``State`` bundle."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources import schemas as S


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a state folder with its declared schema.

    The declared types are applied with a projection, so a file written with
    a narrower or wider type still yields the stored type, and only the
    columns a plan uses are read (Parquet column pruning).
    """
    schema = S.STORED_TABLES[name][0] if name in S.STORED_TABLES else S.LANDED_TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    schema = S.STORED_TABLES[name][0] if name in S.STORED_TABLES else S.LANDED_TABLES[name]
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Growth:
    """The folders that hold a table, and the rows that a job has added since."""

    folders: tuple[str, ...]
    added: tuple[DataFrame, ...] = ()


@dataclass(frozen=True)
class State:
    """The six stored tables as DataFrames; every job returns a new State.

    ``growth`` has the tables that were read from folders and have only grown, so
    that a snapshot writes their new rows alone.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    stock_movements: DataFrame
    purchase_requests: DataFrame
    growth: Mapping[str, Growth] = field(default_factory=dict)

    def with_tables(self, **tables: DataFrame) -> "State":
        """The state with other tables in place of the given ones."""
        return replace(self, **tables, growth={n: g for n, g in self.growth.items() if n not in tables})

    def adding(self, **rows: DataFrame) -> "State":
        """The state with more rows in the given tables."""
        tables = {n: getattr(self, n).unionByName(new) for n, new in rows.items()}
        grown = {n: replace(self.growth[n], added=(*self.growth[n].added, new)) for n, new in rows.items() if n in self.growth}
        return replace(self, **tables, growth={**self.growth, **grown})

    def items(self):
        for logical in S.STATE_TABLES:
            yield logical, getattr(self, logical)


def read_state(spark: SparkSession, base_dir: str) -> State:
    """Read the six stored tables of a state folder."""
    return State(**{logical: read_table(spark, base_dir, stored) for logical, stored in S.STATE_TABLES.items()},
                 growth={logical: Growth((table_path(base_dir, stored),)) for logical, stored in S.STATE_TABLES.items()})


def empty_state(spark: SparkSession) -> State:
    """Six empty, typed tables: the state before the first run."""
    return State(**{logical: empty_table(spark, stored) for logical, stored in S.STATE_TABLES.items()})


def with_defaults(df: DataFrame, table: str, run_ts=None) -> DataFrame:
    """Complete rows for a stored table: omitted columns take the table's
    default (stock 0, total 0, status 'NOVO' or 'PENDENTE', time ``run_ts``),
    other omitted columns are null; columns come in table order and type."""
    schema = S.STORED_TABLES[S.STATE_TABLES[table]][0]
    defaults = S.DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            lit = run_ts if value is None and run_ts is not None else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def rows_to_table(spark: SparkSession, table: str, rows: list[dict], run_ts=None) -> DataFrame:
    """An inline list of rows (dicts of text or numbers) as a typed stored table,
    omitted columns taking their defaults - for example an opening stock list."""
    names = sorted({k for r in rows for k in r})
    raw = spark.createDataFrame([tuple(None if r.get(n) is None else str(r.get(n)) for n in names) for r in rows],
                                ", ".join(f"{n} string" for n in names) or "dummy string")
    return with_defaults(raw.drop("dummy") if not names else raw, table, run_ts)
