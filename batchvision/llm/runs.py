"""Stretches of text that repeat with a period, found exactly by internal pattern matching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_slices

MIN_WORDS = 24  # of a run
MIN_EXPONENT = 3  # times its period that a run is long at least
_BLOCK = 8  # words of the smallest block; 2 * _BLOCK - 1 + its largest short period fit into MIN_WORDS


def dyadic_ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, where in the order of all suffixes those stand that start like each position's.

    Suffixes end with their text, and those of different texts never count as alike.  The last ranks are all
    different, so they give the suffix array.
    """
    n = len(words)
    ends = np.searchsorted(text, text, "right")
    ranks, high, low, size = [], text, words, 1
    while True:
        order = np.lexsort((low, high))
        new = np.ones(n, bool)
        new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        ranks.append(rank.astype(np.int32))
        if new.all():
            return ranks
        next_ = np.arange(n) + size
        high, low = rank, np.where(next_ < ends, rank[np.minimum(next_, n - 1)], -1)
        size *= 2


class WaveletTree:
    """Counts and selects values in any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.ones = []  # per level, how many ones stand before each place
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int64)]))
            values = np.concatenate([values[~one], values[one]])

    def _child(self, ones: np.ndarray, at: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(right, len(ones) - 1 - ones[-1] + ones[at], at - ones[at])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in lo..hi are less than ``limit``."""
        count = np.where(limit >= 1 << self.bits, hi - lo, 0)
        lo = np.where(limit >= 1 << self.bits, hi, lo)
        for level, ones in enumerate(self.ones):
            right = (limit >> (self.bits - 1 - level)) & 1 == 1
            count += np.where(right, (hi - ones[hi]) - (lo - ones[lo]), 0)
            lo, hi = self._child(ones, lo, right), self._child(ones, hi, right)
        return count

    def select(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with exactly ``k`` smaller places before it when lo..hi is sorted."""
        value = np.zeros(len(lo), np.int64)
        for ones in self.ones:
            zeros = (hi - ones[hi]) - (lo - ones[lo])
            right = k >= zeros
            k = np.where(right, k - zeros, k)
            value = value * 2 + right
            lo, hi = self._child(ones, lo, right), self._child(ones, hi, right)
        return value


def _agree(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from places a and b on, or before them."""
    n, total = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        size = 1 << k
        x, y = (a - total - size, b - total - size) if back else (a + total, b + total)
        inside = (x >= 0) & (y >= 0) & (x < n) & (y < n)
        same = inside & (ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)])
        total += np.where(same, size, 0)
    return total


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs in some texts: ``words`` as numbers, ``text`` per word ascending.

    A run of period q holds a whole block of b words that starts at a multiple of b, and the same b words again q
    words later, where b is the largest power of two up to q (or 8, for shorter periods).  So each block asks for its
    next occurrences less than 2b words away.  All places where a block occurs lie in one range of the suffix array,
    and a wavelet tree over it returns the next ones in a window.  Three or more in a window as wide as the block form
    a progression; then the block is periodic itself, and only distances that map the ends of its periodic stretch
    onto those of the next one can be periods.  Each candidate is extended word by word to its full run.
    """
    none = np.zeros(0, np.int64)
    if len(words) < MIN_WORDS:
        return none, none, none
    ranks = dyadic_ranks(words, text)
    suffixes = np.empty(len(words), np.int64)
    suffixes[ranks[-1]] = np.arange(len(words))
    tree, at, period = None, [none], [none]
    for k in range(_BLOCK.bit_length() - 1, len(ranks) - 1):  # blocks at the last level occur once
        size, rank = 1 << k, ranks[k]
        i = np.arange(0, len(words) - size + 1, size)
        lo = rank[i].astype(np.int64)
        hi = lo + np.bincount(rank, minlength=len(rank))[lo]
        i, lo, hi = (x[hi - lo > 1] for x in (i, lo, hi))
        if not len(i):
            continue
        tree = tree or WaveletTree(suffixes)
        for near, far in ([(1, size)] if size == _BLOCK else []) + [(size, 2 * size)]:
            before = tree.below(lo, hi, i + near)
            count = tree.below(lo, hi, i + far) - before
            some, two, many = count > 0, count > 1, count > 2
            first = tree.select(lo[some], hi[some], before[some])
            second = tree.select(lo[two], hi[two], before[two] + 1)
            at += [i[some], i[two]]
            period += [first - i[some], second - i[two]]
            # the stretches around the block and around its next occurrence that repeat as the progression does
            here, there = i[many], first[many[some]]
            step = second[many[two]] - there
            left = [x - _agree(ranks, x, x + step, True) for x in (here, there)]
            right = [x + step + _agree(ranks, x, x + step, False) for x in (here, there)]
            at += [here, here]
            period += [left[1] - left[0], right[1] - right[0]]
    at, period = np.concatenate(at), np.concatenate(period)
    at, period = at[period > 0], period[period > 0]
    start = at - _agree(ranks, at, at + period, True)
    end = at + period + _agree(ranks, at, at + period, False)
    long = end - start >= np.maximum(MIN_WORDS, MIN_EXPONENT * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # of the periods of one stretch only the smallest counts
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches):
    for batch in byte_slices(batches, "text"):
        texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        n = np.array([len(t) for t in texts])
        first = np.cumsum(n) - n
        words = [w for t in texts for w in t]
        codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
        start, end, period = find_runs(codes.astype(np.int64), np.repeat(np.arange(len(n)), n))
        owner = np.searchsorted(first, start, "right") - 1
        runs, kept = [[] for _ in texts], dict.fromkeys(owner.tolist())
        for t in kept:
            kept[t] = np.ones(n[t], bool)
        for t, a, b, q in zip(owner.tolist(), (start - first[owner]).tolist(), (end - first[owner]).tolist(),
                              period.tolist()):
            runs[t].append({"start": a, "length": b - a, "period": q})
            kept[t][a + q:b] = False
        rest = [b" ".join(t if i not in kept else [w for w, k in zip(t, kept[i]) if k]) for i, t in enumerate(texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(runs, _RUNS),
             pa.array(rest, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find where texts repeat themselves at once, and keep the first period of each such run.

    A run is a stretch of consecutive words in which words one period apart are equal; it has at least 24 words and
    three periods, and cannot be extended.  Its period is the smallest possible.  Words are what stands between ASCII
    whitespace.  Texts are searched whole, each within one task, and nothing is shuffled (see :func:`find_runs`).

    Returns one row per input row: the id, ``n_words``, ``runs`` (start as a word number from 0, length and period in
    words, by start and then end) and ``collapsed``: the words that no run holds after its first period, joined by
    single spaces.  A null text has no words.  Repeated rows and rows without an id are treated like all others; other
    columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _collapse, f"id {kind}, n_words long, runs array<struct<start long, length long, period long>>, "
                   "collapsed string").withColumnRenamed("id", id_col)
