"""Token counts, license notices, toxicity and shards, against plain Python on small tables."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from batchvision.llm import licenses, sharding, tokens, toxicity

ODD = [None, "", " ", "a", "ünï çödé 漢字 \U0001f600", "tab\tand\nline\x00nul", "  two  spaces  ", "▁mark ▁", "x" * 40_000]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_token_counts_equal_whole_encodings(table, prose, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [*ODD, prose(1, 9000), "  ".join([prose(2, 4000)] * 2), "<s> </s> <unk>", prose(3, 50), prose(3, 50)]
    encoder = SentencePieceProcessor(model_file=path)
    want = [(i, len((t or "").encode()), len(encoder.encode(t or "")), len(encoder.encode(t or "")) > 4096)
            for i, t in enumerate(texts)]
    assert rows(tokens.count_tokens(table(texts), path, piece_chars=500), "*") == sorted(want, key=str)
    assert tokens.count_tokens(table([]), path).count() == 0


def test_notices_are_found_exactly_and_with_edits(table, prose):
    filler = prose(4, 30)
    texts = [*ODD, f"{filler} MIT-License mit license {filler}", "limit license", "General  Public\nLicense: apache LICENSE",
             f"{filler} Licensd under teh Apache Licence, Version 2.0", "mit licenses", prose(5, 20_000) + " mit license",
             "mozilla public licenseholdersassociation", "mozila public license", "mit license " * 20_000]
    found = {r["doc_id"]: r for r in licenses.scan_notices(table(texts)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    names = [n.words.split() for n in licenses.NAMES]
    for i, text in enumerate(texts):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted(a for name in names for a in range(len(words)) if words[a:a + len(name)] == name)
        spans = found[i]["spans"]
        exact = {n.words for n in licenses.NAMES}
        assert found[i]["n_words"] == len(words)
        assert sorted(s["first_word"] for s in spans if s["notice"] in exact and not s["edits"]) == want
    loose = found[len(ODD) + 3]["spans"]
    assert [(s["label"], s["first_word"]) for s in loose] == [("apache", 30)] and 0 < loose[0]["edits"] <= 4
    assert found[len(ODD) + 6]["spans"] == []  # a longer word is not the notice
    assert [(s["label"], s["edits"]) for s in found[len(ODD) + 7]["spans"]] == [("mpl", 1)]


def test_toxicity_on_held_out_texts(spark, table, prose):
    # invented words stand for insults
    bad = ["grumbok", "fizzwart", "snorlag"]
    texts = [prose(i, 60) + (f" {bad[i % 3]} {prose(-i, 20)} {bad[(i + 1) % 3]}" if i % 4 == 0 else "")
             for i in range(400)]
    docs = table([*texts, None, "", "z" * 30_000])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400) if i % 5] + [(1, None), (9999, 1)],
                                   "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held_out = range(0, 400, 5)
    assert sum(scored[i]["predicted"] == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert len(scored) == 403 and all(0 <= r["score"] <= 1 for r in scored.values())
    assert scored[400]["predicted"] == scored[401]["predicted"] == 0
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, unlabelled).collect()} == {0.0}


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_have_near_equal_bytes(spark, prose, shards):
    # two thirds of the rows share one source, a third is one repeated text
    data = [(i, None if i % 50 == 0 else "same text" if i % 3 == 0 else prose(i, i % 90), None if i % 11 == 0 else
             "big" if i % 3 < 2 else f"s{i % 20}", i % 90, 0) for i in range(3000)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, n_chars int, shard int")
    placed = sharding.shard_by_metadata(docs, {"source": sharding.category("source"),
                                               "n_chars": sharding.magnitude("n_chars")}, shards=shards)
    got = placed.collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    sizes, slots = {}, {}
    for r in got:
        text = (data[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_by_target_size_and_empty_table(table, prose):
    docs = table([prose(i, 40) for i in range(300)])
    sized = sharding.shard_by_metadata(docs, {"s": sharding.category("id")}, shard_bytes=10_000)
    assert sized.groupBy("shard").agg(F.sum("size").alias("n")).where("n > 11000").isEmpty()
    assert sharding.shard_by_metadata(table([]), {"s": sharding.category("id")}, shards=4).count() == 0
