"""Mix sources to target weights by balanced sampling with the cube method.

A source's target over its size is the number of times that each of its
documents is taken: the whole part for certain, the fraction as an inclusion
probability.  The flight phase moves these probabilities, three documents at a
time, along directions that change neither the number of documents nor that of
words, until all but two per block are 0 or 1.  What blocks leave over flies
again in fewer blocks, until each source has at most two documents left, which
the landing rounds to the nearest totals.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import BLANKS
from stockflow.operators.lineage import cut_lineage
from stockflow.operators.numbering import number_rows

BLOCK = 4096
LANDING = 8  # decided documents that the landing may change
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words: each begins at a character after a blank or the start."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{BLANKS}]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, none above three times its source.

    Sources in the order of their names, null last, take the weights in turn.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = cut_lineage(sources.withColumn("weight", weight), "sources")
    limit = MOST_COPIES * F.col("source_size")
    level, total = 0.0, None
    while True:
        full = limit < level * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, limit)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        total = row["total"] or 0
        new = (total - (row["full"] or 0)) / row["open"] if row["open"] else level
        if new <= level:
            break
        level = new
    return sources.select("source", "source_size",
                          F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")).alias("target"))


def fly(chance: list[float], size: list[int], seed: int, land: bool) -> list[float]:
    """Round probabilities to 0 or 1 with their sum and their size-weighted sum unchanged.

    At most two stay between.  ``land`` rounds these, and chooses a few others of
    all sizes anew with them, for the nearest totals.
    """
    rng, p, active = random.Random(seed), list(chance), []
    for i in range(len(p)):
        if not 0 < p[i] < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (size[k] for k in active)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - p[k]) / w if w > 0 else p[k] / -w for k, w in zip(active, way) if w)
        down = min(p[k] / w if w > 0 else (1 - p[k]) / -w for k, w in zip(active, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for k, w in zip(active, way):
            p[k] += step * w
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        active = [k for k in active if 0 < p[k] < 1]
    if land and active:
        others = [k for k in range(len(p)) if 0 < chance[k] < 1 and k not in active]
        active += others[::-(-len(others) // LANDING) or 1]
        wanted, count, mean = sum(p[k] * size[k] for k in active), sum(p[k] for k in active), sum(size) / len(size)

        def error(choice: int) -> float:
            taken = [k for j, k in enumerate(active) if choice >> j & 1]
            return abs(sum(size[k] for k in taken) - wanted) + 0.1 * mean * abs(len(taken) - count)

        best = min(range(2 ** len(active)), key=error)
        for j, k in enumerate(active):
            p[k] = float(best >> j & 1)
    return p


def mix_sources(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs`` (doc_id, source, text).

    ``copies`` says how often the mix takes the document, 0 to 3 times.  Rows of
    one source that share an id are taken together.  Reruns agree.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = source_targets(sizes)
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES))))
    units = _by_source(sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), targets)
    units = (units.withColumn("ratio", F.coalesce(ratio, F.lit(0.0)))
             .withColumn("whole", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.col("whole"))
             .select("source", "doc_id", "size", "source_size", "target", "whole", "chance"))
    schema = units.schema
    done, left, level = [], cut_lineage(units, "mix-units"), 0

    def flight(frame: pd.DataFrame) -> pd.DataFrame:
        # Long documents fly first, so that short ones are left to round.
        frame = frame.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], ignore_index=True)
        chance = fly(frame["chance"].tolist(), frame["size"].tolist(), int(frame["order"].iloc[0]) ^ len(frame),
                     bool(frame["blocks"].iloc[0] == 1))
        return frame.assign(chance=chance)[schema.names]

    while True:
        open_ = left.filter("chance > 0 AND chance < 1")
        done.append(left.filter("chance <= 0 OR chance >= 1"))
        counts = open_.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        if counts.limit(1).count() == 0:
            break
        order = F.xxhash64("doc_id", F.lit(level))
        placed = (_by_source(open_, counts).withColumn("order", order)
                  .withColumn("block", F.pmod(F.xxhash64("order"), F.col("blocks"))))
        left = cut_lineage(placed.groupBy("source", "block").applyInPandas(flight, schema), "mix-units")
        level += 1
    taken = done[0]
    for part in done[1:]:
        taken = taken.unionByName(part)
    taken = taken.select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "source_size", "target",
                         (F.col("whole") + F.round("chance")).cast("int").alias("copies"))
    return (sizes.join(taken, F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def _by_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join a table with one row per source; null is a source too."""
    other = by_source.withColumnRenamed("source", "s")
    return rows.join(other, F.col("source").eqNullSafe(F.col("s"))).drop("s")
