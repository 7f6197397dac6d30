"""Vectorized hashes of words, shingles and substrings over the byte array of many texts at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_WRAP = (1 << 64) - 1
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to n, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(20, (n - 1).bit_length())
        _powers[:] = [np.multiply.accumulate(np.concatenate([[_U(1)], np.full(size - 1, b, _U)]))
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


class Substrings:
    """Hashes of any substrings of one byte array; equal substrings have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def hash_all(self, length: int) -> np.ndarray:
        """Hashes of the substrings of one length from every start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and the offsets of each text's words.

    ``in_word`` tells for each byte value whether it belongs to a word; no word reaches over the end of a text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words (but at least one) has its whole word sequence as its only run.
    """
    weights = mix(np.arange(11, 11 + size + 1, dtype=_U) * _U(0xD6E8FEB86659FD93)) | _U(1)
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    padded = np.concatenate([words, np.zeros(size, _U)])
    full = np.zeros(len(words), _U)
    for j in range(size):
        full += padded[j:j + len(words)] * weights[j]
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], runs)
    found = full[at]
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = np.append(words[bounds[i]:bounds[i + 1]], _U(n[i]))
        found[out_bounds[i]] = (own * np.append(weights[:n[i]], weights[size])).sum(dtype=_U)
    return mix(found), out_bounds
