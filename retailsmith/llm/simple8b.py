"""Simple-8b coding of token ids: 64-bit words, each holding as many ids as fit.

A word's top four bits select how many ids it holds and how wide they are;
the other 60 bits hold them, first id lowest.  Selector 14 is an escape for
ids over 60 bits: it holds an id's upper bits, and the next word the rest.
Coding and decoding work on whole arrays, one selector at a time.
"""

from __future__ import annotations

import numpy as np

# Ids in a word; each takes 60 // count bits. The position in the list is the selector.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 14
WORD = np.dtype("<u8")


def _all_of(narrow: np.ndarray, count: int) -> np.ndarray:
    """For each position with ``count`` values left: whether all of them are true."""
    if len(narrow) < count:
        return narrow[:0]
    span = 1
    while 2 * span <= count:
        narrow = narrow[:-span] & narrow[span:]
        span *= 2
    return narrow[:len(narrow) - (count - span)] & narrow[count - span:]


def pack(ids: np.ndarray) -> np.ndarray:
    """Words that hold the ids in order; greedy: each word takes as many as it can."""
    ids = np.asarray(ids).astype(WORD)
    n = len(ids)
    if not n:
        return np.empty(0, WORD)
    selector = np.full(n, len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, -1, -1):
        fits = _all_of(ids < WORD.type(1 << 60 // COUNTS[s]), COUNTS[s])
        if not fits.any():
            break  # a larger count has narrower ids still
        selector[:len(fits)][fits] = s
    step = np.array(COUNTS)[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += step[i]
    starts = np.array(starts)
    chosen = selector[starts]
    words = np.empty(len(starts), WORD)
    for s in np.unique(chosen):
        mine = chosen == s
        count = COUNTS[s]
        word = np.full(int(mine.sum()), int(s) << 60, WORD)
        for k in range(count):
            word |= (ids[starts[mine] + k] & WORD.type(2**60 - 1)) << WORD.type(k * (60 // count))
        words[mine] = word
    upper = ids[starts] >> WORD.type(60)
    escaped = np.flatnonzero((chosen == len(COUNTS) - 1) & (upper != 0))
    return np.insert(words, escaped, upper[escaped] | WORD.type(ESCAPE << 60))


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` was given."""
    words = np.asarray(words, WORD)
    selector = (words >> WORD.type(60)).astype(np.int64)
    held = np.array([*COUNTS, 0, 0])[selector]
    ends = np.cumsum(held)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, WORD)
    for s in np.unique(selector[selector < ESCAPE]):
        mine = selector == s
        count = COUNTS[s]
        width = 60 // count
        start, word = (ends - held)[mine], words[mine]
        for k in range(count):
            ids[start + k] = word >> WORD.type(k * width) & WORD.type(2**width - 1)
    escapes = np.flatnonzero(selector == ESCAPE)
    ids[ends[escapes]] |= words[escapes] << WORD.type(60)
    return ids
