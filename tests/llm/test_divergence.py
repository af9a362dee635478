"""Source divergence against its SQL statement, on given tables and on rows made up for the test."""

import pytest

from stockflow.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.oracle import diff, duck

SCHEMA = "text string, lang string, source string, rank string, n int"


def _compare(docs, folder):
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    con = duck(str(folder))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    assert diff(source_divergence(docs), con, SOURCE_DIVERGENCE_SQL) == ""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, data_root, tmp_path, name):
    _compare(spark.read.parquet(f"{data_root}/{name}/documents.parquet"), tmp_path)


def test_odd_rows(spark, tmp_path):
    """Ties in value, letters outside ASCII, digits and signs between letters, and sources without a kept term."""
    rows = [(f"Alpha beta-BETA é{i % 3} É x1y", "en", f"s{i % 2}", "clash", 1) for i in range(24)]
    rows += [("zeta eta theta iota 日本 日本語 K k", "en", "s2", None, None)] * 11
    rows += [(None, None, None, None, None), ("", "", "", None, None), ("only once", "en", "s3", None, None), ("9 9", "de", "s0", None, None),
             ("", "de", None, None, None), ("word " * 30_000, "en", "s1", None, None)]
    _compare(spark.createDataFrame(rows, SCHEMA), tmp_path)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
