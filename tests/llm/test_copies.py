"""Exact copies against a plain dictionary of texts."""

import pytest

from batchvision.llm import copies, queries
from oracle import assert_same, duck


def plain(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in rows)


def test_copies_equal_a_dictionary_of_texts(spark, prose):
    edge = "e" * copies.FIRST_BYTES
    long = prose(1, 9000)
    texts = [None, "", "", " ", "a", "A", "a", edge, edge, edge + "e", edge[:-1], edge + prose(2, 300),
             edge + prose(2, 300), edge + prose(2, 300) + " ", "ü" * 40, "ü" * 40, "ü" * 40, "nul\x00", "nul",
             long, long, long + "x", "x" + long]
    texts += ["hot copy " + long[:2000]] * 300 + [prose(i, 30) for i in range(300)]
    rows = list(enumerate(texts))
    # further columns bear the names that the operator uses inside
    docs = spark.createDataFrame([(i, t, "x", 7, 1) for i, t in rows],
                                 "doc_id long, text string, rest string, group int, size int").repartition(5)
    got = copies.mark_copies(docs, carry=("group", "rest"))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "group", "rest"]
    assert sorted(tuple(r)[:4] for r in got.collect()) == plain(rows)
    assert got.where("group != 7 or rest != 'x'").isEmpty()


def test_copies_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c")]
    got = copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (2, 2, 2, True), (None, 2, 2, False),
        (None, None, 2, True), (None, None, 2, True)], key=str)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_copies_of_an_empty_table(spark, kind):
    assert copies.mark_copies(spark.createDataFrame([], f"doc_id {kind}, text string")).count() == 0


def test_document_copies_match_their_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(queries.document_copies(spark, tables), duck(tables), queries.DOCUMENT_COPIES_SQL)
