"""How the vocabularies of the sources of a corpus differ, within each language.

A term is a run of letters A-Z, a-z or characters outside ASCII; only A-Z are
lower-cased.  A language keeps the terms that at least ``MIN_DOCS`` of its
documents hold.  Every source, and the language as a whole, gives a kept term
the smoothed share ``1 + floor(10^9 (n + 2) / (N + 2 V))`` of its ``n``
occurrences among ``N``, with ``V`` kept terms.  Two shares p and q are
``floor((p - q)^2 / (p + q))`` apart.

Terms of one source with equal counts there and in the language are equally far
from the language, so the distance is computed once per count cell.  Cells with
equal distances are merged and ranked with their numbers of terms, and only
cells that reach into the top are expanded into terms.

Null texts, languages and sources count as empty ones.  Repeated rows are
documents of their own.  An empty table gives an empty result, and a source
without a kept term still has its shares of the smoothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.lineage import cut_lineage

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
FLUSH_TERMS = 400_000
BLOCK_SHARES = 1_000_000
_TERM = re.compile(rb"[a-z\x80-\xff]+")

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 2) // (coalesce(t.total, 0) + 2 * l.v) AS p,
           1 + 1000000000 * (k.n + 2) // (l.total + 2 * l.v) AS q
    FROM sources JOIN kept k USING (lang) JOIN langs l USING (lang)
    LEFT JOIN totals t USING (lang, source) LEFT JOIN counts c USING (lang, source, term)),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM parts)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source, and the documents that hold it.

    Every source also has a row with a null term, so that one without terms is known.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, held) in found.items():
                yield pd.DataFrame({
                    "lang": lang, "source": source,
                    "term": [None, *(t.decode("utf-8", "replace") for t in n)],
                    "n": np.fromiter((0, *n.values()), dtype=np.int64, count=len(n) + 1),
                    "docs": np.fromiter((0, *map(held.__getitem__, n)), dtype=np.int64, count=len(n) + 1),
                })

        for frame in frames:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
                n, held = found.setdefault((lang, source), (Counter(), Counter()))
                size -= len(n)
                terms = _TERM.findall(text.encode("utf-8", "replace").lower())
                n.update(terms)
                held.update(set(terms))
                size += len(n)
                if size > FLUSH_TERMS:
                    yield from rows()
                    found, size = {}, 0
        yield from rows()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (filled.mapInPandas(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term, exact for any count."""
    return F.lit(1) + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                      (total + 2 * kept).cast("decimal(20,0)"))


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far every two sources of a language are apart, summed over all kept terms.

    ``shares`` has (lang, term, place, p) for the terms that occur in a source, ``sources`` has
    (lang, source, place, unseen): the source's place in its language, and its share of a term it lacks.
    """
    langs = (sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "unseen", "source"))).alias("all"))
             .select("lang", F.col("all.unseen").alias("unseen"), F.col("all.source").alias("names")))
    terms = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("held"))
             .select("lang", F.col("held.place").alias("places"), F.col("held.p").alias("ps")))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang", sort=False):
                unseen = np.asarray(rows["unseen"].iloc[0], dtype=np.int64)
                total = np.zeros((len(unseen), len(unseen)), dtype=np.int64)
                step = max(1, BLOCK_SHARES // len(unseen))
                for at in range(0, len(rows), step):
                    part = rows.iloc[at:at + step]
                    p = np.repeat(unseen[:, None], len(part), axis=1)
                    p[np.concatenate(part["places"].to_list()),
                      np.repeat(np.arange(len(part)), part["places"].str.len())] = np.concatenate(part["ps"].to_list())
                    for i in range(len(unseen) - 1):
                        total[i, i + 1:] += ((p[i] - p[i + 1:]) ** 2 // (p[i] + p[i + 1:])).sum(axis=1)
                a, b = np.triu_indices(len(unseen), 1)
                yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total[a, b]})

    halves = (terms.join(langs.select("lang", "unseen"), "lang").mapInPandas(sums, "lang string, a int, b int, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = halves.union(halves.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = (sources.select("lang", "source", F.col("place").alias("a")).join(langs.select("lang", "names"), "lang")
              .select("lang", "source", "a", F.posexplode("names").alias("b", "item")).filter("a <> b"))
    return (others.join(both, ["lang", "a", "b"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def leading_terms(shares: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): the terms that a source uses more than its language, furthest first.

    ``shares`` has (lang, source, term, n, all_n, p, q) for the terms that occur in a source.
    """
    cell = ["lang", "source", "n", "all_n"]
    cells = (shares.groupBy(*cell, "p", "q").agg(F.count(F.lit(1)).alias("terms")).filter("p > q")
             .withColumn("value", _distance("p", "q")))
    furthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(furthest)).filter(F.col("place") <= top)
              .withColumn("before", F.sum("terms").over(furthest) - F.col("terms")).filter(F.col("before") < top))
    chosen = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).select(*cell, "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (shares.select(*cell, F.col("term").alias("item")).join(chosen, cell)
            .select("lang", "source", "item", "value").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by distance, part ``term``
    the ``top`` terms that set the source apart from its language.
    """
    counts = cut_lineage(count_terms(docs), "term-counts")
    kept = (counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= min_docs).drop("docs"))
    held = cut_lineage(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all_n"), "kept-terms")

    langs = (held.groupBy("lang", "term").agg(F.first("all_n").alias("all_n"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("all_n").alias("lang_total")))
    sources = (counts.filter("term IS NULL").select("lang", "source")
               .join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "v", "lang_total"])
               .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
               .withColumn("unseen", F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"), F.col("v"))).otherwise(1)))
    sources = cut_lineage(sources, "sources")
    shares = (held.join(sources, ["lang", "source"])
              .withColumn("p", _share(F.col("n"), F.col("total"), F.col("v")))
              .withColumn("q", _share(F.col("all_n"), F.col("lang_total"), F.col("v"))))

    pairs = source_distances(shares, sources)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(leading_terms(shares, top).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
