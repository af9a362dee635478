"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is keyed by its labels in reverse order, so a rule's host and all its
subdomains form one interval of keys.  Pages and rules are cut into key ranges
and sorted; every range receives the rules whose interval reaches into it.  One
sweep over a range keeps a stack of the nested rules that are active.  Ranges
are cut inside a host too, so a host with a third of all pages fills many.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 8192
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = "\U0010ffff"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _ActiveRules:
    """The rules of one host, found by the longest path that starts a given one."""

    def __init__(self, key: str) -> None:
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, host: str, path: str, action: str) -> None:
        old = self.rules.get(path)
        self.rules[path] = (host + path, max(action, old[1]) if old else action)
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def find(self, path: str) -> tuple[str, str] | None:
        for n in self.lengths:
            if n <= len(path) and path[:n] in self.rules:
                return self.rules[path[:n]]
        return None


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` (host, path, action) apply to their host and its subdomains where
    the url's path starts with theirs.  The longest host and path wins; of equal
    rules with both actions, ``block`` wins.  Rules with a null or an empty host
    are ignored.  Without a rule the verdict is ``default``.
    """
    host, path = split_url(F.col("url"))
    salt = F.hex(F.xxhash64("page_id"))
    pages = (pages.select(F.col("page_id").cast("string").alias("page_id"), host.alias("host"), path.alias("path"), salt.alias("salt"))
             .withColumn("key", F.concat_ws("\x01", _host_key(F.col("host")), "path", "salt")))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The sample only places the cuts between ranges.
    share = min(1.0, SAMPLE / max(1, pages.count()))
    sample = sorted(r.key for r in pages.select("key").sample(share, seed=1).collect())
    n_ranges = min(4 * parts, max(1, len(sample)))
    cuts = sorted({sample[i * len(sample) // n_ranges] for i in range(1, n_ranges)})

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["range"] = [bisect_right(cuts, k) for k in frame["key"]]
            yield frame

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["range"] = [list(range(bisect_right(cuts, k), bisect_right(cuts, k + _LAST) + 1)) for k in frame["key"]]
            yield frame.explode("range")

    # Ids travel as text, since a column with nulls would turn them into floating-point numbers.
    schema = "page_id string, host string, path string, action string, key string, range int"
    nothing = F.lit(None)
    placed = pages.select("page_id", "host", "path", nothing.cast("string").alias("action"), "key",
                          F.lit(0).alias("range")).mapInPandas(place, schema)
    rules = (rules.filter("host <> ''").select(nothing.cast("string").alias("page_id"), "host",
                                               F.coalesce("path", F.lit("")).alias("path"), "action",
                                               _host_key(F.col("host")).alias("key"), F.lit(0).alias("range")))

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[_ActiveRules] = []
        current = None
        for frame in frames:
            found, keep = [], []
            for i, (host, path, action, key, number) in enumerate(
                    zip(frame["host"], frame["path"], frame["action"], frame["key"], frame["range"])):
                if number != current:
                    current, stack = number, []
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if action is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_ActiveRules(key))
                    stack[-1].add(host, path, action)
                    continue
                fits = [f for f in (active.find(path) for active in stack) if f]
                found.append(max(fits, key=lambda f: len(f[0])) if fits else (None, default))
                keep.append(i)
            if keep:
                out = frame.iloc[keep][["page_id", "host", "path"]]
                yield out.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])

    return (placed.unionByName(rules.mapInPandas(spread, schema))
            .repartition(parts, "range").sortWithinPartitions("range", "key", F.col("action").isNull())
            .mapInPandas(sweep, "page_id string, host string, path string, rule string, verdict string")
            .withColumn("page_id", F.col("page_id").cast("long")))
