"""Periodic runs against a search of all periods of all texts."""

import random

import numpy as np
import pytest

from batchvision.llm import runs


def plain_runs(words):
    """Every maximal stretch with each period; for equal stretches the smallest period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        a = 0
        while a < len(words) - q:
            b = a
            while b < len(words) - q and words[b] == words[b + q]:
                b += 1
            if b > a and b + q - a >= max(24, 3 * q):
                found.setdefault((a, b + q), q)
            a = b + 1
    return [(a, b - a, q) for (a, b), q in sorted(found.items())]


def mixed_text(seed):
    """Letters with repeats inside repeats."""
    r = random.Random(seed)
    words = []
    while len(words) < r.choice([30, 200, 900]):
        part = r.choices("ab" if r.random() < 0.5 else "abcdefgh", k=r.randint(1, 12))
        for _ in range(r.randint(0, 3)):
            part = part * r.randint(1, 5) + r.choices("abc", k=r.randint(0, 2))
        words += part[:400]
        if r.random() < 0.3:
            words += words[-r.randint(1, len(words)):] * r.randint(1, 3)
    return words[:2000]


def test_runs_equal_a_search_of_all_periods():
    texts = [mixed_text(i) if i % 50 else [] for i in range(250)]
    texts += [["a"] * n for n in (23, 24, 25, 1000)] + [list("abc") * 8, list("abcdefgh") * 3, list("abcdefghi") * 2]
    thue = "a"
    for _ in range(10):
        thue += thue.translate({97: 98, 98: 97})
    fibonacci = ["a", "ab"]
    for _ in range(13):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [list(thue), list(fibonacci[-1])]
    codes = np.array([ord(w) for t in texts for w in t], np.int64)
    n = np.array([len(t) for t in texts])
    start, end, period = runs.find_runs(codes, np.repeat(np.arange(len(n)), n))
    first = np.cumsum(n) - n
    owner = np.searchsorted(first, start, "right") - 1
    got = [[] for _ in texts]
    for t, a, b, q in zip(owner, start, end, period):
        got[t].append((a - first[t], b - a, q))
    for words, found in zip(texts, got):
        assert found == plain_runs(words), "".join(words)


def test_texts_keep_the_first_period_of_each_run(spark, prose):
    phrase = prose(1, 9)
    texts = [None, "", " \t\n", "x", f"{prose(2, 50)}\n{' '.join([phrase] * 4)}  {prose(3, 40)}", "la " * 60_000,
             prose(4, 30_000), f"a b {'ü ' * 30}", " ".join([phrase] * 3 + [prose(5, 300)] * 3)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(8, texts[8], "x", 1), (None, "a", None, None)]
    got = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = ("a" if r["doc_id"] is None else texts[r["doc_id"]] or "").encode().split()
        found = plain_runs(words) if len(words) < 5000 else [(0, 60_000, 1)] if words[0] == b"la" else []
        assert r["n_words"] == len(words) and [tuple(x) for x in r["runs"]] == found
        kept = [w for i, w in enumerate(words) if not any(a + q <= i < a + n for a, n, q in found)]
        assert r["collapsed"].encode() == b" ".join(kept)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_runs_of_an_empty_table(spark, kind):
    assert runs.collapse_runs(spark.createDataFrame([], f"doc_id {kind}, text string")).count() == 0
