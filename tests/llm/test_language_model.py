"""Language-model scores: exact unigrams, and a filter that gives counts back."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from batchvision.llm import language_model


def test_scores(table, prose):
    vocabulary = prose(1, 300).split()
    sentence = [" ".join(vocabulary[(i * 7 + j) % 300] for j in range(12)) for i in range(30)]
    texts = [None, "", "The THE the", "x" * 9000, *[f"{sentence[i % 30]} {sentence[i * i % 30]}" for i in range(400)]]
    texts += [" ".join(reversed(t.split())) for t in texts[4:44]]
    docs = table(texts)
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = [[x for x in re.split("[ \t-\r]+", (t or "").lower()) if x] + [None] for t in texts]
    counts = Counter(x for i, t in enumerate(tokens) if i % 4 != 1 for x in t)
    n, v = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            i % 4 == 1, len(own), sum(counts[x] > 0 for x in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in own))
    usual = [i for i in range(4, 404) if i % 4 == 1]
    assert np.mean([found[i]["score"] for i in usual]) > 0.5 * np.mean([found[i]["base_score"] for i in usual])
    assert np.mean([found[i]["score"] for i in usual[:10]]) > np.mean([found[i]["score"] for i in range(405, 444, 4)])
    assert language_model.score_texts(table([]), F.lit(True)).count() == 0


def test_a_filter_of_many_segments_holds_all_counts(table, prose):
    docs = table([prose(i % 40, 60) for i in range(120)])
    whole, split = ({r["doc_id"]: r["score"] for r in language_model.score_texts(
        docs, F.col("doc_id") % 4 != 1, **more).collect()} for more in ({}, {"max_filter_bytes": 2000}))
    assert np.mean([abs(whole[i] - split[i]) for i in whole]) < 0.01 * abs(np.mean(list(whole.values())))
