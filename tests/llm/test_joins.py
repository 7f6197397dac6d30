"""Similarity joins, repeats and benchmark leaks, against brute force on small tables."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from batchvision.llm import jaccard, neighbours, repeats, templates
from batchvision.llm.common import Scratch
from batchvision.llm.graph import components


def linked_classes(ids, linked):
    """The smallest id that each id reaches over the pairs for which ``linked`` holds."""
    label = {i: i for i in ids}
    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 140)}


def edited(text, at, word="changed"):
    words = text.split(" ")
    for i in at:
        words[i % len(words)] = f"{word}{i}"
    return " ".join(words)


@pytest.mark.parametrize("pivots", [2, 32])
def test_jaccard_classes(table, prose, monkeypatch, pivots):
    monkeypatch.setattr(jaccard, "PIVOTS", pivots)
    monkeypatch.setattr(jaccard, "LARGE", 2)  # so that regions are divided
    base, shared = prose(1, 120), prose(2, 60)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", base, base, base.upper()]
    texts += [edited(base, [i]) for i in range(40)]  # a large group of near copies
    texts += [edited(base, range(0, k, 5)) for k in range(5, 60, 5)]  # up to and beyond the limit
    texts += [f"{shared} {prose(i, 90)}" for i in range(50, 70)]  # a passage in common, but no link
    texts += [edited(prose(80, 3000), range(0, 10 * k, 10)) for k in range(0, 120, 20)]
    sets = []
    for t in texts:
        w = [x for x in re.split("[ \t-\r]+", (t or "").lower()) if x]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    want = linked_classes(range(len(texts)), lambda a, b: sets[a] and
                          100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = jaccard.jaccard_classes(table(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), want[i]) for i in range(len(texts))}
    assert jaccard.jaccard_classes(table([])).count() == 0


def test_a_common_passage_makes_no_large_region(spark, table, prose):
    passage = prose(2, 30)
    texts = [edited(f"{prose(i, 60)} {passage}", at) for i in range(100, 160) for at in ([], [30])]
    docs = table(texts).selectExpr("doc_id AS id", "text")
    described = docs.mapInArrow(jaccard._describe(5, 80), "id long, n long, set long, least long")
    scratch = Scratch(spark, "test")
    items = jaccard._candidates(docs, described, 5, 80, scratch)
    assert items.count() == len(texts)
    regions = jaccard._regions(items, 80, scratch).groupBy("region").count().collect()
    assert {r["count"] for r in regions} == {2}


def test_repeats_are_cut_to_the_byte(table, prose):
    passage, other = prose(3, 40), "é" * 30 + prose(4, 20)
    texts = [None, "", "short", prose(5, 90), f"{prose(6, 20)} {passage} {prose(7, 20)}", passage, f"x{passage}y{passage}",
             "ab" * 300, "ba" * 200, f"{prose(8, 5)}{other}", f"{other}{prose(9, 5)}", passage[:49], passage[:50],
             *[f"{prose(i, 4)} {passage[i:]} {other[:i + 5]}" for i in range(10, 40)], prose(5, 90)]
    first, want = {}, {}
    raw = [(t or "").encode() for t in texts]
    for i, t in enumerate(raw):
        for s in range(len(t) - 49):
            first.setdefault(t[s:s + 50], i)
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for s in range(len(t) - 49):
            if first[t[s:s + 50]] < i:
                gone[s:s + 50] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        want[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                   hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore"))
    found = repeats.remove_repeats(table(texts), carry=("id", "n")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], len(r["spans"]), r["kept_sha256"], r["kept"])
            for r in found} == want
    assert {(r["doc_id"], r["n"]) for r in found} == {(i, i) for i in range(len(texts))}
    assert repeats.remove_repeats(table([])).count() == 0


def test_known_anchors_of_different_tasks_are_answered_apart(prose):
    salts = set()
    for task in range(5):
        ids = pa.array([10 * task + 1, 10 * task + 2])
        batch = pa.RecordBatch.from_arrays([ids, pa.array([prose(1, 40)] * 2)], ["id", "text"])
        for sent in repeats._send_anchors(50, 1)([batch]):
            salts |= {r["salt"] for r in sent.to_pylist() if r["known"]}
    assert len(salts) == 5


def test_suffixes_are_sorted():
    r = np.random.default_rng(1)
    data = np.concatenate([r.integers(97, 99, 3000), np.full(200, 97)]).astype(np.uint8)
    starts = r.integers(0, len(data) - 50, 4000)
    group = r.integers(0, 3, 4000)
    order, first = repeats.equal_suffixes(data, starts, group, 50)
    keys = [(group[i], data[starts[i]:starts[i] + 50].tobytes()) for i in order]
    assert keys == sorted(keys)
    assert list(first) == [i for i, k in enumerate(keys) if not i or keys[i - 1] != k]


def test_benchmark_items_with_other_values(spark, table, prose):
    item = "If Ann walks 12 km to the old mill and then 7 km back with her friend Bob how far did Ann walk"
    twice = "the sum of 4 and 4 is what a child learns on the first day of school in town"
    items = spark.createDataFrame([(1, item), (2, prose(1, 30)), (3, "too short to tell"), (4, None), (1, item), (5, twice)],
                                  "item_id long, text string")
    other = item.replace("12 km", "9 miles").replace("7 km", "30 miles").replace("Ann", "Eve").replace("Bob", "Tom")
    texts = [None, "", prose(2, 50), f"{prose(3, 20)} {item}. {prose(4, 20)}", f"{prose(5, 9)} {other}",
             prose(1, 30), " ".join(prose(1, 30).split()[5:20]), " ".join(prose(1, 30).split()[:9]) + " " + prose(6, 30),
             "too short to tell", twice.replace("4 and 4", "5 and 5"), twice.replace("4 and 4", "5 and 6")]
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in templates.find_benchmark_items(table(texts), items).collect()}
    assert found == {(3, 1): True, (4, 1): False, (5, 2): True, (6, 2): True, (9, 5): False}
    assert templates.find_benchmark_items(table([]), items).count() == 0
    assert templates.find_benchmark_items(table(texts), items.limit(0)).count() == 0


def test_names_that_open_sentences_and_capitals(spark, table, prose):
    item = "Tom has 5 apples. Ann has 7 pears. Tom gives Ann 2 apples. How many apples does Tom have now?"
    other = item.replace("Tom", "Eve").replace("Ann", "Bob").replace("5", "9")
    mixed = other.replace("Eve gives", "Sue gives")  # one name of the item became two
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [other, item.upper(), item.lower(), f"{prose(1, 20)}. {other.upper()}", mixed, prose(2, 40)]
    found = {r["doc_id"]: r["verbatim"] for r in templates.find_benchmark_items(table(texts), items).collect()}
    assert found == {0: False, 1: True, 2: True, 3: False}


def test_near_duplicate_embeddings(spark):
    r = np.random.default_rng(2)
    centers = r.standard_normal((1500, 32))
    vectors = [*centers, *(centers[:200] + 0.05 * r.standard_normal((200, 32))),
               *(centers[0] + 0.05 * r.standard_normal((400, 32))), *(centers[1] + 0.35 * r.standard_normal((60, 32)))]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + [(9000 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    found = {r["vec_id"]: r for r in neighbours.near_duplicates(frame).collect()}
    got, want = np.array([found[i]["n_links"] for i in range(len(x))]), near.sum(1)
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
    assert all(found[i]["component_id"] == 0 for i in range(1700, 2100))
    assert all((found[9000 + i]["n_links"], found[9000 + i]["component_id"]) == (0, 9000 + i) for i in range(len(odd)))
    assert neighbours.near_duplicates(frame.limit(0)).count() == 0


def test_large_groups_of_near_copies_are_linked_with_each_other(spark):
    r = np.random.default_rng(3)
    center, aside = np.linalg.qr(r.standard_normal((64, 2)))[0].T
    groups = [center, center + 0.3 * aside, center + 0.6 * aside]  # the outer two are linked through the middle one
    x = np.concatenate([g + 0.004 * r.standard_normal((100, 64)) for g in groups] + [[center] * 30])
    x = np.concatenate([x, r.standard_normal((500, 64))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = x @ x.T >= 0.9
    found = {v["vec_id"]: v for v in neighbours.near_duplicates(frame).collect()}
    assert [found[i]["component_id"] for i in range(len(x))] == [0] * 330 + list(range(330, len(x)))
    assert [found[i]["n_links"] for i in range(len(x))] == list(near.sum(1) - 1)


def test_missed_pairs_count_as_much_as_a_large_group(spark, monkeypatch):
    r = np.random.default_rng(4)
    pairs = r.standard_normal((40, 32))
    x = np.concatenate([pairs[0] + 0.01 * r.standard_normal((400, 32)), pairs[1:], pairs[1:] + 0.01])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    search = neighbours._search
    monkeypatch.setattr(neighbours, "AUDITS", 1)
    monkeypatch.setattr(neighbours, "_search", lambda *a: search(*a).where("a < 400 and b < 400"))
    with pytest.raises(RuntimeError, match="recall"):
        neighbours.near_duplicates(frame)


@pytest.mark.parametrize("rows", [1, 50, 10_000])
def test_shared_shingles_are_found_in_small_parts(monkeypatch, rows):
    monkeypatch.setattr(jaccard, "ROWS", rows)
    shingles, sets = np.random.default_rng(3).integers(0, (300, 40), (500, 2)).T
    batches = [pa.record_batch([pa.array(shingles[i:i + 20]), pa.array(sets[i:i + 20])], ["shingle", "set"])
               for i in range(0, 500, 20)]
    found = {(r["shingle"], r["set"]) for b in jaccard._shared(batches) for r in b.to_pylist()}
    pairs = set(zip(shingles.tolist(), sets.tolist()))
    assert found == {(a, b) for a, b in pairs if any((a, c) in pairs for c in range(40) if c != b)}
