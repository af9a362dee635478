"""Toxicity: a bidirectional gated recurrent network with attention over windows of words.

Every word enters as two kinds of evidence: of the word itself and of its
character n-grams, so an unseen form of a known stem still counts.  Evidence is
the log-odds of a hashed feature between toxic and clean training documents.
The network reads overlapping windows of 32 words in both directions, pools
its states by attention, and a document scores as its most toxic window.
Everything learned comes from at most ``MAX_DOCS`` documents of each label, and
the tables have a fixed number of buckets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import code_points, groups

WINDOW, STEP, HIDDEN, INPUTS = 32, 16, 8, 4
BUCKETS = 1 << 20
MAX_DOCS = 4000
_WORD = re.compile(r"\w+")
_MULT = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)]


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each distinct word, buckets of all its 4- and 5-character n-grams from its start mark, their starts."""
    marked = ["<" + w + ">\0\0\0\0" for w in words]
    chars = np.concatenate([code_points("".join(marked)), np.zeros(4, np.uint32)])
    first = np.cumsum([0] + [len(m) for m in marked[:-1]])
    n = len(chars) - 4
    four = sum((chars[k:n + k] * _MULT[k] for k in range(4)), np.zeros(n, np.uint32))
    five = four + chars[4:] * _MULT[4]
    fold = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(12)
    grams = np.stack([fold(four), fold(five ^ np.uint32(0x5BD1E995))], axis=1)
    grams[chars[:n] == 0] = 0  # what starts between words would reach into the next one
    powers = np.arange(len(chars) - 4, dtype=np.uint32) - np.repeat(first, np.diff(np.append(first, n))).astype(np.uint32)
    whole = np.add.reduceat((chars[:n] + np.uint32(7)) * (powers * np.uint32(2) + np.uint32(1)) * (chars[:n] ^ _MULT[0]), first, dtype=np.uint32)
    return fold(whole ^ np.uint32(0x3C6EF372)), grams, first


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # float32 log-odds by bucket
    weights: dict[str, np.ndarray]

    def inputs(self, words: list[str]) -> np.ndarray:
        """INPUTS numbers per distinct word."""
        whole, grams, first = _features(words)
        char = self.evidence[grams]
        high = np.maximum.reduceat(char, first, axis=0)
        size = np.diff(np.append(first, len(char)))
        mean = np.add.reduceat(char.sum(axis=1), first) / (2 * size)
        return np.stack([self.evidence[whole], high[:, 0], high[:, 1], mean], axis=1).astype(np.float32) / 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(p: dict[str, np.ndarray], x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Logits of windows x (steps, windows, inputs); all-zero inputs are padding that the attention skips."""
    steps, n, _ = x.shape
    states = np.empty((steps, n, 2 * HIDDEN), np.float32)
    kept: dict = {"x": x, "gates": {}}
    for d, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        w, u, b = p[f"w{d}"], p[f"u{d}"], p[f"b{d}"]
        given = x @ w + b
        h = np.zeros((n, HIDDEN), np.float32)
        for t in order:
            zr = _sigmoid(given[t, :, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(given[t, :, 2 * HIDDEN:] + (r * h) @ u[:, 2 * HIDDEN:])
            if keep:
                kept["gates"][d, t] = (h, z, r, c)
            h = h + z * (c - h)
            states[t, :, d * HIDDEN:(d + 1) * HIDDEN] = h
    raw = states @ p["a"]
    raw = np.where(np.any(x != 0, axis=2), raw, np.float32(-1e9))
    att = np.exp(raw - raw.max(axis=0))
    att /= att.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", att, states)
    kept |= {"states": states, "att": att, "pooled": pooled}
    return pooled @ p["o"] + p["c"][0], kept


def _gradients(p: dict[str, np.ndarray], kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
    """Back-propagation through time of the summed loss with the given logit errors."""
    x, states, att = kept["x"], kept["states"], kept["att"]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["o"], g["c"][0] = kept["pooled"].T @ error, error.sum()
    to_pooled = np.outer(error, p["o"])
    to_att = np.einsum("tnh,nh->tn", states, to_pooled)
    to_raw = att * (to_att - (att * to_att).sum(axis=0))
    g["a"] = np.einsum("tn,tnh->h", to_raw, states)
    to_states = att[:, :, None] * to_pooled + to_raw[:, :, None] * p["a"]
    steps = len(x)
    for d, order in enumerate((range(steps - 1, -1, -1), range(steps))):
        u, back = p[f"u{d}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in order:
            h, z, r, c = kept["gates"][d, t]
            back = back + to_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
            dc = back * z * (1 - c * c)
            dz = back * (c - h) * z * (1 - z)
            drh = dc @ u[:, 2 * HIDDEN:].T
            dr = drh * h * r * (1 - r)
            dzr = np.concatenate([dz, dr], axis=1)
            every = np.concatenate([dzr, dc], axis=1)
            g[f"w{d}"] += x[t].T @ every
            g[f"b{d}"] += every.sum(axis=0)
            g[f"u{d}"][:, :2 * HIDDEN] += h.T @ dzr
            g[f"u{d}"][:, 2 * HIDDEN:] += (r * h).T @ dc
            back = back * (1 - z) + drh * r + dzr @ u[:, :2 * HIDDEN].T
    return g


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 450, seed: int = 7) -> dict[str, np.ndarray]:
    """Train on windows x (steps, windows, inputs) with labels y by about ``steps`` steps of Adam; both labels weigh the same."""
    epochs = -(-steps // max(1, len(y) // 256))
    rng = np.random.default_rng(seed)
    new = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"a": new(2 * HIDDEN), "o": new(2 * HIDDEN), "c": np.zeros(1, np.float32)}
    for d in (0, 1):
        p |= {f"w{d}": new(INPUTS, 3 * HIDDEN), f"u{d}": new(HIDDEN, 3 * HIDDEN), f"b{d}": np.zeros(3 * HIDDEN, np.float32)}
    mean, square, step = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2)), None, 0
    mean, square = mean
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for part in np.array_split(order, max(1, len(y) // 256)):
            logit, kept = _forward(p, np.ascontiguousarray(x[:, part]), keep=True)
            error = ((_sigmoid(logit) - y[part]) * weight[part] / len(part)).astype(np.float32)
            step += 1
            for k, g in _gradients(p, kept, error).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.02 * (1 - epoch / epochs)
                p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return p


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), at most ``max_docs`` of each label by id hash.

    Unless both labels occur, nothing scores as toxic.
    """
    key = F.xxhash64("doc_id")
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == y).orderBy(key, "doc_id").limit(max_docs) for y in (0, 1)]
    # At most 2 * max_docs rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(
        "text", "toxic", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros((4, BUCKETS + 1), np.int32)
        for frame, texts in groups(frames):
            for text, y in zip(texts, 2 * frame["half"] + frame["toxic"]):
                words = list(set(_WORD.findall(text.lower())))
                hits[y, BUCKETS] += 1
                if words:
                    whole, grams, _ = _features(words)
                    hits[y, np.unique(np.concatenate([whole, grams.ravel()]))] += 1
        used = np.flatnonzero(hits.any(axis=0))
        yield pd.DataFrame({"bucket": used, **{f"n{i}": hits[i, used] for i in range(4)}})

    kinds = [f"n{i}" for i in range(4)]
    found = (sample.mapInPandas(count, "bucket int, " + ", ".join(f"{k} long" for k in kinds)).groupBy("bucket")
             .agg(*[F.sum(k).alias(k) for k in kinds]).toArrow().to_pandas())
    halves = np.zeros((2, 2, BUCKETS + 1))
    halves[:, :, found["bucket"]] = found[kinds].to_numpy(float).T.reshape(2, 2, -1)
    n = halves.sum(axis=0)[:, -1]
    if not n.all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), {})

    def log_odds(hits: np.ndarray) -> np.ndarray:
        clean, toxic = hits[:, :-1]
        rate = (hits[1, -1] + 1) / (hits[:, -1].sum() + 2)
        return (np.log((toxic + 4 * rate) / (clean + 4 * (1 - rate))) - np.log(rate / (1 - rate))).astype(np.float32)

    model = ToxicityModel(log_odds(halves.sum(axis=0)), {})
    # The network learns on each half with the evidence of the other, where a document's own label doesn't count.
    without = [log_odds(halves[1]), log_odds(halves[0])]
    shared = docs.sparkSession.sparkContext.broadcast(without)

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The window with the most evidence of each document, and one from elsewhere in each clean one."""
        for frame, texts in groups(frames):
            for text, y, half in zip(texts, frame["toxic"], frame["half"]):
                words = _WORD.findall(text.lower())
                if words:
                    x = ToxicityModel(shared.value[half], {}).inputs(words)
                    top = int(x.sum(axis=1).argmax())
                    places = {max(0, min(top - top * 7919 % WINDOW, len(x) - WINDOW))}
                    if y == 0:
                        places.add(len(x) * 31 % max(1, len(x) - WINDOW))
                    for at in places:
                        part = np.zeros((WINDOW, INPUTS), np.float32)
                        part[:len(x[at:at + WINDOW])] = x[at:at + WINDOW]
                        yield pd.DataFrame({"x": [part.tobytes()], "toxic": [y]})

    rows = sample.mapInPandas(windows, "x binary, toxic int").toArrow().to_pandas().sort_values(["toxic", "x"])
    x = np.stack([np.frombuffer(b, np.float32).reshape(WINDOW, INPUTS) for b in rows["x"]], axis=1)
    model.weights = fit_network(x, rows["toxic"].to_numpy(np.float32))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score", keep_text: bool = False) -> DataFrame:
    """Append a score (0 to 1) to every row of ``docs``; texts without a word score 0.

    The text itself is only returned with ``keep_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    other = [c for c in docs.columns if c != name and (keep_text or c != "text")]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame, texts in groups(frames, max_chars=500_000):
            split = [_WORD.findall(t.lower()) for t in texts]
            sizes = np.array([len(s) for s in split])
            out = np.zeros(len(texts))
            if sizes.sum() and model.weights:
                ids, distinct = pd.factorize(np.array([w for s in split for w in s], dtype=object))
                x = np.concatenate([model.inputs(list(distinct)), np.zeros((1, INPUTS), np.float32)])
                ids = np.append(ids, np.full(WINDOW, len(distinct)))
                first = np.cumsum(sizes) - sizes
                has = np.flatnonzero(sizes)
                n = np.maximum(0, -(-(sizes[has] - WINDOW) // STEP)) + 1
                owner = np.repeat(has, n)
                at = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STEP
                at = np.minimum(at, np.maximum(0, sizes[owner] - WINDOW))
                inside = at[None, :] + np.arange(WINDOW)[:, None]
                words = np.where(inside < sizes[owner], ids[np.minimum(inside + first[owner], len(ids) - 1)], len(distinct))
                logits = np.concatenate([_forward(model.weights, x[words[:, k:k + 4096]])[0] for k in range(0, len(owner), 4096)])
                out[has] = _sigmoid(np.maximum.reduceat(logits.astype(float), np.cumsum(n) - n))
            yield frame[other].assign(**{name: out})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in other)
    return docs.select(*other, *(() if keep_text else ("text",))).mapInPandas(score, f"{fields}, `{name}` double")
