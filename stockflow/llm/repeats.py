"""Removal of passages that an earlier document holds too, exact to the byte.

Every window of 50 bytes has an anchor: the smallest hash of its 16-byte
strings.  Equal windows have equal anchors, so only windows whose anchor occurs
in several documents can repeat.  Their runs of text go to shards by anchor.  A
shard sorts all its suffixes by prefixes of doubling length (the refinement of
Larsson and Sadakane), and suffixes that stay together at 50 bytes are equal
windows; the smallest document among them decides what the others lose.

The text around a very frequent anchor fills several shards.  Each of them then
passes on one copy of every window it holds, and tasks that own a range of the
sorted windows merge these lists by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.text import groups, mix64
from stockflow.operators.lineage import cut_lineage
from stockflow.session import own_run, work_path

WINDOW, GRAM = 50, 16
SHARD_BYTES = 1_000_000
MERGE_ROWS = 100_000
_LEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.compression.codec": "zstd"}
_SPAN = WINDOW - GRAM + 1


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each byte; empty for less than 50 bytes."""
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64)
    padded = data.astype(np.uint64)
    eight = padded[:-7].copy()
    for i in range(1, 8):
        eight = (eight << np.uint64(8)) | padded[i:len(data) - 7 + i]
    low = mix64(mix64(eight[:-8]) + eight[8:])
    for size in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-size], low[size:])
    return np.minimum(low[:-(_SPAN - 32)], low[_SPAN - 32:])


def anchor_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """The bytes of all texts, where each text begins, and the runs of windows with one anchor.

    A run (text, anchor, begin, end) holds the windows from ``begin`` to ``end``, counted over all bytes, and lies in one text.
    """
    parts = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    anchors = window_anchors(data)
    text = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
    place = np.flatnonzero(text[:len(anchors)] == text[len(text) - len(anchors):])
    anchors, text = anchors[place], text[place]
    cuts = np.flatnonzero((anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])) + 1
    begin = np.concatenate([[0], cuts]) if len(place) else cuts
    end = np.concatenate([cuts, [len(place)]])[:len(begin)] - 1
    return data, np.cumsum(sizes) - sizes, pd.DataFrame(
        {"text": text[begin], "anchor": anchors[begin].view(np.int64), "begin": place[begin], "end": place[end]})


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` sorted by their first 50 bytes, and where each group of equal ones begins.

    The first sort takes eight bytes.  Each further one looks only at groups that
    are still larger than one, and orders them by the ranks found so far at 8, 16
    and 18 bytes further on, which doubles the sorted length to 16, 32 and 50.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.zeros(len(data), np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i:len(data) + i]
    order = np.argsort(eight)
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = eight[order[1:]] != eight[order[:-1]]
    rank = np.empty(len(data), np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins[:-1], np.arange(len(data)), 0))
    for ahead in (8, 16, 18):
        slots = np.flatnonzero(~(begins[:-1] & begins[1:]))
        if not len(slots):
            break
        at = order[slots]
        key = (rank[at] << 32) | rank[np.minimum(at + ahead, len(data) - 1)]
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        order[slots], begins[slots] = at, new
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
    return order, np.flatnonzero(begins[:-1])


def equal_windows(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of all segments: the segment, the place in it, and a number that equal windows share."""
    n = np.array([len(s) for s in segments]) - WINDOW + 1
    segment = np.repeat(np.arange(len(segments)), n)
    window = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
    order, begins = suffix_order(np.frombuffer(b"".join(segments), np.uint8))
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))
    return segment, window, group[np.arange(len(segment)) + segment * (WINDOW - 1)]


def _smallest(group: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document of each group, by group number."""
    low = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, group, docs)
    return low


def first_documents(segments: list[bytes], docs: np.ndarray) -> pd.DataFrame:
    """Runs (segment, a, b, first): the windows a to b of a segment occur first in document ``first``.

    ``docs`` has the smallest document of each segment.
    """
    segment, window, group = equal_windows(segments)
    first = _smallest(group, docs[segment])[group]
    begin = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (segment[1:] != segment[:-1])]))
    end = np.concatenate([begin[1:], [len(first)]]) - 1
    return pd.DataFrame({"segment": segment[begin], "a": window[begin], "b": window[end], "first": first[begin]})


def shard_windows(segments: list[bytes], docs: np.ndarray) -> pd.DataFrame:
    """Rows (segment, a, b, first, same, head): each window alone, its number in the shard, and its bytes once a number."""
    segment, window, group = equal_windows(segments)
    _, head, same = np.unique(group, return_index=True, return_inverse=True)
    heads = np.full(len(same), None, object)
    heads[head] = [segments[segment[i]][window[i]:window[i] + WINDOW] for i in head]
    return pd.DataFrame({"segment": segment, "a": window, "b": window, "first": _smallest(same, docs[segment])[same],
                         "same": same, "head": heads})


def merge_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first document of every window over all shards, for one range of the sorted windows."""
    rows = list(frames)
    if rows:
        rows = pd.concat(rows)
        heads = np.array(rows["head"].tolist(), f"S{WINDOW}")
        at = np.searchsorted(np.unique(heads), heads)
        yield rows[["shard", "same"]].assign(first=_smallest(at, rows["first"].to_numpy())[at])


@contextmanager
def _lean_disks(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of each step once its table is written, and pack these tables tightly."""
    before = {key: spark.conf.get(key, None) for key in _LEAN}
    for key, value in _LEAN.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) for every row of ``docs`` (doc_id, text).

    Removed is every byte of a 50-byte string that also starts in a document with
    a smaller id, judged on the texts as given.  A null text is empty.  Rows that
    share an id are one document, and rows without an id keep their text.
    ``kept_text`` is the rest as bytes, since a cut may split a character.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    spans = work_path(spark, "repeated-spans")
    with own_run(spark, "repeats"), _lean_disks(spark):
        segments = work_path(spark, "shared-segments")
        with own_run(spark, "anchors"):
            _write_shared_segments(docs.filter("doc_id IS NOT NULL"), segments)
        _repeated_spans(spark.read.parquet(segments), shard_bytes).write.parquet(spans)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in groups(frames):
            out = []
            for doc, text, spans in zip(frame["doc_id"], texts, frame["spans"]):
                data = _encode(text)
                change = np.zeros(len(data) + 1, np.int32)
                if spans is not None:
                    spans = np.asarray(spans)
                    np.add.at(change, spans[::2], 1)
                    np.add.at(change, spans[1::2] + WINDOW, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                out.append((doc, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    # Ids travel as text: beside a missing one, pandas would round large numbers.
    return (docs.join(spark.read.parquet(spans), "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(remove, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _encode(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _write_shared_segments(known: DataFrame, path: str) -> None:
    """Write (anchor, doc_id, begin, segment): the runs of text around anchors that several documents have."""
    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in groups(frames):
            runs = anchor_runs(texts)[2][["text", "anchor"]].drop_duplicates()
            yield pd.DataFrame({"anchor": runs["anchor"], "doc_id": frame["doc_id"].to_numpy()[runs["text"]]})

    # One pass by anchor; a window spills a hot one to disk, and no join deals the rows again.
    same = Window.partitionBy("anchor")
    by_doc = cut_lineage(known.mapInPandas(anchors, "anchor long, doc_id long")
                         .withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
                         .filter("low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, texts in groups(b.to_pandas() for b in batches):
            data, starts, runs = anchor_runs(texts)
            # One search for all texts: a number for each text is mixed into its anchors.
            salt = mix64(np.arange(1, len(texts) + 1, dtype=np.uint64)).view(np.int64)
            wanted = np.concatenate(frame["anchors"].tolist()) ^ np.repeat(salt, frame["anchors"].map(len))
            runs = runs[np.isin(runs["anchor"].to_numpy() ^ salt[runs["text"]], wanted)]
            text, begin = runs["text"].to_numpy(), runs["begin"].to_numpy()
            sizes = runs["end"].to_numpy() - begin + WINDOW
            ends = np.cumsum(sizes)
            content = data[np.arange(sizes.sum()) + np.repeat(begin - ends + sizes, sizes)]
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs["anchor"].to_numpy()), pa.array(frame["doc_id"].to_numpy()[text]),
                 pa.array((begin - starts[text]).astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(content)])],
                ["anchor", "doc_id", "begin", "segment"])

    known.join(by_doc, "doc_id").mapInArrow(cut, "anchor long, doc_id long, begin int, segment binary").write.parquet(path)


def _repeated_spans(pieces: DataFrame, shard_bytes: int) -> DataFrame:
    """(doc_id, spans): first and last window of each run that an earlier document holds, in one list."""
    content = F.xxhash64("segment").alias("content")
    distinct = cut_lineage(pieces.groupBy("anchor", "segment").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
                           .select("*", content, F.length("segment").alias("size")), "distinct-segments")
    shards = 1 + (distinct.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    # A hot anchor overfills its shard, so only the anchors of overfull shards are counted one by one.
    dealt = distinct.select("anchor", "size", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
    overfull = F.sum("size") > 2 * shard_bytes
    full = cut_lineage(dealt.groupBy("shard").agg(overfull.alias("full")).filter("full").select("shard"), "full-shards")
    hot = cut_lineage(dealt.join(full, "shard").groupBy("anchor").agg(overfull.alias("hot")).filter("hot"), "hot-anchors")

    def rank(frame: pd.DataFrame) -> pd.DataFrame:
        dealt = frame["hot"].to_numpy(bool)
        several = frame["anchor"].duplicated(keep=False) & ~dealt
        alone = frame[~several & ~dealt]
        found = [alone[["anchor", "content"]].assign(
            a=0, b=alone["segment"].map(len) - WINDOW, first=alone["doc_id"], last=alone["last"])]
        for part, search in ((frame[several], first_documents), (frame[dealt], shard_windows)):
            if len(part):
                runs = search(part["segment"].tolist(), part["doc_id"].to_numpy())
                at = runs.pop("segment").to_numpy()
                found.append(runs.assign(**{c: part[c].to_numpy()[at] for c in ("anchor", "content", "last")}))
        found = pd.concat(found).reindex(columns=["anchor", "content", "a", "b", "first", "last", "same", "head"])
        found = found.fillna({"same": -1}).assign(shard=frame["shard"].iloc[0])
        # What no later document holds takes nothing away; windows of hot anchors wait for the other shards.
        return found[(found["first"] < found["last"]) | (found["same"] >= 0)].drop(columns="last")

    # All segments of an anchor share a shard, but those of a hot one are dealt by content.
    ranked = cut_lineage(distinct.drop("size").join(hot, "anchor", "left").withColumn("hot", F.col("hot").isNotNull())
                         .withColumn("shard", F.pmod(F.xxhash64("anchor", F.when(F.col("hot"), F.col("content"))), F.lit(shards)))
                         .groupBy("shard").applyInPandas(
        rank, "anchor long, content long, a int, b int, first long, same long, head binary, shard long"), "ranked-windows")
    heads = ranked.filter("head IS NOT NULL").select("shard", "same", "first", "head")
    merged = (heads.repartitionByRange(1 + heads.count() // MERGE_ROWS, "head")
              .mapInPandas(merge_shards, "shard long, same long, first long"))
    columns = ["anchor", "content", "a", "b", "first"]
    firsts = (ranked.filter("same < 0").select(columns)
              .unionByName(ranked.filter("same >= 0").drop("first").join(merged, ["shard", "same"]).select(columns)))

    return (pieces.select("anchor", content, "doc_id", "begin").join(firsts, ["anchor", "content"])
            .filter("first < doc_id").groupBy("doc_id")
            .agg(F.flatten(F.collect_list(F.array(F.col("begin") + F.col("a"), F.col("begin") + F.col("b")))).alias("spans")))
