"""Chat transcripts: a hidden Markov model recovers who speaks, and turns are rendered in one form.

Each line is in one of six states: the first or a later line of a user's, an
assistant's or the system's turn.  What a line shows is its speaker marker, if
any, and whether it asks a question.  Markers may be missing or come from any
common style.  The Viterbi path is found in pieces, so that a conversation of
any length spreads over many tasks: every piece of lines first yields its best
scores between all pairs of states, these are chained per conversation, and
then each piece is decoded between its known ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["user", "assistant", "system"]
_NAMES = {"user": "user|human|customer|question|q|instruction|prompt|me",
          "assistant": "assistant|ai|bot|answer|a|response|model|agent",
          "system": "system|context|note"}
_MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|?|\[)?(?:" + "|".join(f"(?P<{r}>{n})" for r, n in _NAMES.items())
                     + r")(?:\*\*)?\s*(?::|\|?>|\])(?:\*\*)?\s*", re.IGNORECASE)
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"

# States 0-2 start a turn of the roles above, 3-5 continue it.
_MOVES = np.log(np.array([
    [.02, .36, .02, .60, 1e-9, 1e-9], [.36, .02, .02, 1e-9, .60, 1e-9], [.36, .02, .02, 1e-9, 1e-9, .60],
    [.02, .27, .01, .70, 1e-9, 1e-9], [.27, .02, .01, 1e-9, .70, 1e-9], [.28, .01, .01, 1e-9, 1e-9, .70]]))
_FIRST = np.log(np.array([.70, .10, .20, 1e-9, 1e-9, 1e-9]))
_START_SHOWS = np.where(np.eye(3, 4) > 0, .80, .01) + np.array([0, 0, 0, .17])  # user, assistant, system, no marker
_SHOWS = np.log(np.vstack([_START_SHOWS, np.tile([.005, .005, .005, .985], (3, 1))]))
_ASKS = np.log(np.array([[.7, .3], [.95, .05], [.98, .02], [.9, .1], [.95, .05], [.98, .02]]))
_KEYS = ["conv_id", "piece"]


def _shown(text: str) -> np.ndarray:
    found = _MARKER.match(text)
    return _SHOWS[:, ROLES.index(found.lastgroup) if found else 3] + _ASKS[:, int(text.rstrip().endswith("?"))]


def _pieces(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys, also across batches."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        new[0] = not rest or tuple(rest[-1][keys].iloc[-1]) != tuple(frame[keys].iloc[0])
        cuts = np.flatnonzero(new)
        for a, b in zip([0, *cuts], [*cuts, len(frame)]):
            if a in cuts and rest:
                yield pd.concat(rest, ignore_index=True)
                rest = []
            if b > a:
                rest.append(frame.iloc[a:b])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _between(texts: list[str]) -> np.ndarray:
    """Best score from each state before the lines to each state of the last one."""
    scores = np.where(np.eye(6) > 0, 0.0, -np.inf)
    for text in texts:
        scores = (scores[:, :, None] + _MOVES[None]).max(axis=1) + _shown(text)
    return scores


def _path(texts: list[str], before: int, last: int) -> list[int]:
    """Best states of the lines between two known ones; ``before`` is -1 at the start of a conversation."""
    score, back = (_FIRST if before < 0 else _MOVES[before]) + _shown(texts[0]), []
    for text in texts[1:]:
        every = score[:, None] + _MOVES
        back.append(every.argmax(axis=0))
        score = every.max(axis=0) + _shown(text)
    path = [last]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def parse_transcripts(lines: DataFrame, span: int = 64) -> DataFrame:
    """(conv_id, line_no, role, starts_turn, rendered) for every row of ``lines`` (conv_id, line_no, text).

    ``span`` line numbers form a piece.  ``rendered`` is the line without its
    marker; the first line of a turn closes the turn before and opens its own
    with the role, so that the lines in order are the canonical transcript.  A null text is an empty line; rows without a conversation or a
    number are left out.
    """
    lines = (lines.filter("conv_id IS NOT NULL AND line_no IS NOT NULL")
             .select("conv_id", F.floor(F.col("line_no") / span).cast("long").alias("piece"),
                     F.col("line_no").cast("long").alias("line_no"), F.coalesce("text", F.lit("")).alias("text")))
    ordered = lambda rows: rows.repartition(*_KEYS).sortWithinPartitions(*_KEYS, "line_no", "text")

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(*piece[_KEYS].iloc[0], _between(piece["text"].tolist()).ravel().tolist(),
                  (_FIRST + _shown(piece["text"].iloc[0])).tolist(),
                  _between(piece["text"].tolist()[1:]).ravel().tolist()) for piece in _pieces(frames, _KEYS)]
        yield pd.DataFrame(found, columns=[*_KEYS, "scores", "first", "rest"])

    def chain(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece", ignore_index=True)
        best = [(np.array(frame["first"][0])[:, None] + np.array(frame["rest"][0]).reshape(6, 6)).max(axis=0)]
        tables = [np.array(s).reshape(6, 6) for s in frame["scores"]]
        for table in tables[1:]:
            best.append((best[-1][:, None] + table).max(axis=0))
        last = [int(best[-1].argmax())]
        for k in range(len(frame) - 1, 0, -1):
            last.append(int((best[k - 1] + tables[k][:, last[-1]]).argmax()))
        last.reverse()
        return frame[_KEYS].assign(before=[-1, *last[:-1]], last=last)

    numbers = "array<double>"
    ends = (ordered(lines).mapInPandas(summarise, f"conv_id long, piece long, scores {numbers}, first {numbers}, rest {numbers}")
            .groupBy("conv_id").applyInPandas(chain, "conv_id long, piece long, before int, last int"))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _pieces(frames, _KEYS):
            texts = piece["text"].tolist()
            states = _path(texts, int(piece["before"][0]), int(piece["last"][0]))
            bare = [_MARKER.sub("", t, count=1) if s < 3 else t for t, s in zip(texts, states)]
            follows = bool(piece["before"][0] >= 0)
            rendered = [(f"{_CLOSE}\n" * (i > 0 or follows) + f"{_OPEN}{ROLES[s]}\n" if s < 3 else "") + t
                        for i, (t, s) in enumerate(zip(bare, states))]
            yield piece[["conv_id", "line_no"]].assign(role=[ROLES[s % 3] for s in states],
                                                       starts_turn=[s < 3 for s in states], rendered=rendered)

    return (ordered(lines.join(ends, _KEYS))
            .mapInPandas(decode, "conv_id long, line_no long, role string, starts_turn boolean, rendered string"))
