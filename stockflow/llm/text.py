"""Word and character arrays shared by the corpus operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so Unicode spaces stay inside words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd

GROUP_CHARS = 1_000_000
BLANKS = " \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def groups(frames: Iterator[pd.DataFrame], text_col: str = "text",
           max_chars: int = GROUP_CHARS) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Split Arrow batches into runs of rows with about ``max_chars`` characters, texts without nulls.

    Working arrays then stay small whatever the batch holds; one longer text is a run of its own.
    """
    for frame in frames:
        texts = ["" if t is None else t for t in frame[text_col].tolist()]
        start = total = 0
        for i, text in enumerate(texts):
            if i > start and total + len(text) > max_chars:
                yield frame.iloc[start:i], texts[start:i]
                start, total = i, 0
            total += len(text)
        if texts:
            yield frame.iloc[start:], texts[start:]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        factors = np.full(max(2 * n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[name] = np.multiply.accumulate(factors)
    return have[:n]


class Words:
    """The words of several texts, with hashes of any run of consecutive words.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: Sequence[str], lower: bool) -> None:
        split = [(t.encode("utf-8", "replace").lower() if lower else t.encode("utf-8", "replace")).split()
                 for t in texts]
        self.first = np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])
        joined = b" ".join(chain.from_iterable(split))
        data = np.frombuffer(joined, dtype=np.uint8)
        gaps = np.flatnonzero(data == 32)
        if self.first[-1]:
            self._start = np.concatenate([[0], gaps + 1])
            self._end = np.concatenate([gaps, [len(data)]])
        else:
            self._start = self._end = np.zeros(0, dtype=np.int64)
        n = len(data) + 1
        sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, n)[:-1], out=sums[1:])
        self._sums = sums
        self._down = _power("down", pow(_BASE, -1, 2**64), n)

    def runs(self, begin: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """64-bit hashes of the runs of ``size`` words that begin at the given words."""
        start, end = self._start[begin], self._end[begin + size - 1]
        return mix64((self._sums[end] - self._sums[start]) * self._down[start])

    def shingles(self, i: int, size: int) -> np.ndarray:
        """Hashes of text i's runs of ``size`` words in order; of a shorter text, one hash of all its words."""
        a, b = int(self.first[i]), int(self.first[i + 1])
        if a == b:
            return np.zeros(0, dtype=np.uint64)
        if b - a < size:
            return self.runs(np.array([a]), b - a)
        return self.runs(np.arange(a, b - size + 1), size)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
