"""Periodic runs of words: stretches in which a phrase repeats without a break.

A run has period ``q`` if words ``q`` apart are identical, and is maximal if no
neighbouring word extends it.  By the runs theorem, every run holds a root: the
longest Lyndon word that starts at some position, under the order of the words
or under its reverse.  So runs are found in three steps:

1. The first phase of Baier's suffix sorter groups positions by their longest
   Lyndon word, which gives its length at every position.  It works once for
   each of the two orders.
2. Every such word is taken for a root and extended to both sides by longest
   common extensions.
3. What is long enough for its period is a run.

Only stretches that could hold a run are sorted.  In a run of ``least`` words
or more, half as many words in a row are repeated within the document, so all
words outside such repeats are left out beforehand.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 12
# Documents are searched together up to about this many words, to spare small ones the fixed cost.
TOGETHER_WORDS = 200_000


def lyndon_lengths(symbols: list[int], n_symbols: int) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; ``symbols`` are 0 to ``n_symbols - 1``.

    All positions start in the group of their symbol.  The highest group is
    taken off: each unbroken row of its members is appended to the position
    before it, which moves to a new group, just above the one it leaves and
    the higher the longer the row.  What a position has gathered when its own
    group comes off is its Lyndon word.
    """
    n = len(symbols)
    members: list[list[int]] = [[] for _ in range(n_symbols)]
    for i in range(n - 1, -1, -1):
        members[symbols[i]].append(i)
    group = list(symbols)
    # Groups in order, and the positions that are left.
    below, above = list(range(-1, n_symbols - 1)), [*range(1, n_symbols), -1]
    left, right = list(range(-1, n)), list(range(1, n + 2))
    lengths = [0] * n
    top = n_symbols - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        members[top] = own
        if own:
            width = right[own[0]] - own[0]
            extended: dict[tuple[int, int], list[int]] = {}
            for i in own:
                lengths[i] = width
                before, after = left[i], right[i]
                left[after] = before
                if before >= 0:
                    right[before] = after
                    if group[before] != top:
                        extended.setdefault(((after - i) // width, group[before]), []).append(before)
            for key in sorted(extended, reverse=True):
                old, new, higher = key[1], len(members), above[key[1]]
                members.append(extended[key])
                for i in extended[key]:
                    group[i] = new
                below.append(old)
                above.append(higher)
                above[old] = new
                if higher >= 0:
                    below[higher] = new
        top = below[top]
    return lengths


class CommonExtensions:
    """Longest common extensions of pairs of positions, to the right and to the left.

    Equal stretches of 1, 2, 4, ... symbols have equal names, up to the
    length at which no stretch repeats.
    """

    def __init__(self, symbols: np.ndarray):
        self.names = [symbols.astype(np.int32)]
        while len(last := self.names[-1]) > (half := 1 << (len(self.names) - 1)):
            pairs = last[:-half].astype(np.int64) << 32 | last[half:]
            distinct, names = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break
            self.names.append(names.astype(np.int32))

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on; ``a < b``."""
        return self._walk(a, b, 1)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``; ``a < b``."""
        return self._walk(a, b, -1)

    def _walk(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        far = np.zeros(len(a), np.int64)
        # The longest stretch may fit more than once, every shorter one at most once after it.
        for k in range(len(self.names) - 1, -1, -1):
            name, size = self.names[k], 1 << k
            active = np.arange(len(a))
            while len(active):
                shift = way * far[active] - (size if way < 0 else 0)
                x, y = a[active] + shift, b[active] + shift
                inside = (x >= 0) & (y < len(name))
                active, x, y = active[inside], x[inside], y[inside]
                active = active[name[x] == name[y]]
                far[active] += size
                if k < len(self.names) - 1:
                    break
        return far


def find_runs(symbols: np.ndarray, n_marks: int = 0, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` symbols and two periods, as rows (start, length, period), sorted.

    Symbols under ``n_marks`` are separators: each occurs once, in falling order.
    """
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    n_symbols, found = int(symbols.max()) + 1, []
    same = CommonExtensions(symbols)
    # A separator is lower than any word in both orders.
    reverse = np.where(symbols < n_marks, symbols, n_symbols - 1 - symbols + n_marks)
    for order in (symbols, reverse):
        period = np.array(lyndon_lengths(order.tolist(), n_symbols), np.int64)
        start = np.flatnonzero(np.arange(len(symbols)) + period < len(symbols))
        period = period[start]
        after, before = same.right(start, start + period), same.left(start, start + period)
        length = before + period + after
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start - before, length, period], 1)[run])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_stretches(symbols: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a row of ``size`` words that its document repeats.

    Compared by hash: a collision keeps a word that could be left out, no more.
    """
    inside = np.zeros(len(symbols), bool)
    n = len(symbols) - size + 1
    if n < 2:
        return inside
    h = document[:n].astype(np.uint64)
    for i in range(size):
        h = (h ^ h >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + symbols[i:n + i].astype(np.uint64)
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    for i in range(size):
        inside[i:n + i] |= again
    return inside


def document_runs(documents: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of each document, given as lists of words: rows (start, length, period), sorted."""
    sizes = np.array([len(words) for words in documents], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    none = np.empty((0, 3), np.int64)
    if not first[-1]:
        return [none] * len(documents)
    symbols, _ = pd.factorize(np.array([w for words in documents for w in words], object))
    document = np.repeat(np.arange(len(documents)), sizes)
    place = np.flatnonzero(repeated_stretches(symbols, document, (least + 1) // 2))
    if not len(place):
        return [none] * len(documents)
    # One separator after each unbroken stretch of a document.
    ends = np.flatnonzero((np.diff(place, append=-1) != 1) | (np.diff(document[place], append=-1) != 0))
    _, words = np.unique(symbols[place], return_inverse=True)
    n_marks = len(ends)
    joined = np.insert(words + n_marks, ends + 1, np.arange(n_marks)[::-1])
    origin = np.insert(place, ends + 1, -1)
    runs = find_runs(joined, n_marks, least)
    runs[:, 0] = origin[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = document[runs[:, 0]]
    runs[:, 0] -= first[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(documents))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(w for w, repeats in zip(words, accumulate(change.tolist())) if not repeats)


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """A text's runs and what remains without their repeats, as (n_words, runs, collapsed).

    ``runs`` holds each run of at least ``least`` words and two periods as
    (start, length, period), counted in words and sorted by start, then
    period.  ``collapsed`` is the text's words joined by one space, of each run
    only the first period.  Words end at ASCII white space; a null or empty
    text has none.  Time and memory grow with the text's length, also where
    it consists of repeats alone.
    """
    @F.pandas_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text.encode().split())
            size += len(waiting[-1])
            if size >= TOGETHER_WORDS:
                rows += described(waiting)
                waiting, size = [], 0
        return pd.DataFrame(rows + described(waiting), columns=["n_words", "runs", "collapsed"])

    def described(documents: list[list[bytes]]) -> list[tuple]:
        return [(len(words), [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                 without_repeats(words, runs).decode())
                for words, runs in zip(documents, document_runs(documents, least))]

    return found(F.coalesce(text, F.lit("")))
