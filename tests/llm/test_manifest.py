"""The Merkle manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from batchvision.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """All levels of a tree above some nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def plain_root(parts, fanout):
    return climb([climb(p, fanout)[-1][0] for p in parts], fanout)[-1][0]


def plain_proof(levels, i, fanout):
    out = ""
    for level in levels[:-1]:
        a = i - i % fanout
        out += "".join(level[a:i] + level[i + 1:a + fanout])
        i //= fanout
    return out


@pytest.mark.parametrize("fanout, sizes", [(2, [700, 1, 256, 257]), (3, [40, 2]), (2, [5]), (2, [1])])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, sizes):
    rows, parts = [], []
    for p, size in enumerate(sizes):  # the first part has no name
        parts.append([h(f"leaf {p} {i}") for i in range(size)])
        rows += [(1000 * i + p, None if p == 0 else f"p{p}", leaf, h("changed", leaf) if i % 7 == 3 else None, "x")
                 for i, leaf in enumerate(parts[-1])]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, changed_leaf string, node string")
    got = {r["doc_id"]: r for r in manifest.build_manifest(table.repartition(7), fanout=fanout).collect()}
    assert len(got) == len(rows)
    trees = [climb(p, fanout) for p in parts]
    upper = climb([t[-1][0] for t in trees], fanout)
    for i, _, leaf, changed, _ in rows:
        p, at = i % 1000, i // 1000
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, trees[p][-1][0], upper[-1][0])
        assert r["proof_sha256"] == h(plain_proof(trees[p], at, fanout) + plain_proof(upper, p, fanout))
        assert r["verified"] == (changed is None) and (r["copied"] is None) == (changed is None)
        if changed and at % 5 == 3:
            other = [[changed if (q, j) == (p, at) else x for j, x in enumerate(part)] for q, part in enumerate(parts)]
            assert r["version_root"] == r["copied"][-1] == plain_root(other, fanout)
        if changed is None:
            assert r["version_root"] == upper[-1][0]


def test_leaves_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "ü", None), (None, "", 12)], "a long, b string, c int").select(
        manifest.leaf(F.col("a"), F.col("b"), F.col("c")).alias("leaf"))
    assert [r["leaf"] for r in rows.collect()] == [h("1:1", "2:ü", "-"), h("-", "0:", "2:12")]


def test_manifest_of_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, lang string, leaf string, changed_leaf string"
    assert manifest.build_manifest(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a", h("x"), None), (1, "a", h("x"), None), (None, "a", h("y"), None), (1, "a", h("w"), None)]
    got = manifest.build_manifest(spark.createDataFrame(rows, schema)).collect()
    order = [h("y"), *sorted([h("x"), h("x"), h("w")])]
    assert len(got) == 4 and {r["root"] for r in got} == {plain_root([order], 2)} and all(r["verified"] for r in got)
