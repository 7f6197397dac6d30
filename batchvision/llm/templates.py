"""Benchmark questions in documents, verbatim or with other numbers, names and units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import byte_slices, utf8
from .hashing import BYTE_CODES, Substrings, mix, shingles, word_bounds

_U = np.uint64
WINDOW = 8  # words of a template window
CELLS = 1 << 22  # of the table that tells which windows the benchmark may have
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams pound pounds ounce ounces ml l "
         "liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month "
         "months year years dollar dollars cent cents euro euros percent degrees").split()

_IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_NOT_DIGIT = np.array([not 48 <= b <= 57 for b in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:\n"))
_NUMBER, _NAME, _UNIT = mix(np.array([1, 2, 3], _U) * _U(0xA24BAED4963EE407))


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return Substrings(data, _CODES).hash(np.concatenate([[0], ends[:-1]]), ends)


def _capital(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether words start with a capital of the Latin alphabet, accented ones included."""
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    return ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))


def _ordinary_words(batches):
    """The hashes of all words that stand in lower case."""
    for batch in byte_slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        starts, ends, _ = word_bounds(data, offsets, _IN_WORD)
        if len(starts):
            small = ~_capital(data, starts)
            words = np.unique(Substrings(data, _CODES).hash(starts[small], ends[small]))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], ["word"])


def template(data: np.ndarray, offsets: np.ndarray, units: np.ndarray, ordinary: np.ndarray):
    """The words of each text as (hashes, hashes in two templates, offsets of each text's words).

    In a template, a number, a unit after a number, and a name are placeholders of their type; all other words stand
    for themselves in lower case.  Names are words with a capital inside a sentence in the first template.  In the
    second they are all words but the ``ordinary`` ones, so that it is the same at the start of a sentence, in
    capitals and in lower case.
    """
    starts, ends, bounds = word_bounds(data, offsets, _IN_WORD)
    words = Substrings(data, _CODES).hash(starts, ends)
    if not len(words):
        return words, (words, words), bounds
    letters = np.concatenate([[0], np.cumsum(_NOT_DIGIT[data])])
    number = letters[ends] == letters[starts]
    breaks = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(words), bool)
    opens[1:] = breaks[starts[1:]] > breaks[ends[:-1]]
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    after_number = np.concatenate([[False], number[:-1]]) & ~opens
    unit = after_number & np.isin(words, units)
    names = _capital(data, starts) & ~opens, ~np.isin(words, ordinary)
    return words, tuple(np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
                        for name in names), bounds


def _windows(ordinary: np.ndarray, wanted: np.ndarray | None):
    """Template windows (all, or those whose cell is wanted) with their place and the words they were made of."""
    units = _word_hashes(UNITS)

    def run(batches):
        for batch in byte_slices(batches, "text"):
            words, templates, bounds = template(*utf8(batch.column("text")), units, ordinary)
            if len(words) < WINDOW:
                continue
            seen = None
            for canon in templates:
                found, first = shingles(canon, bounds, WINDOW)
                n = np.diff(first)
                owner = np.repeat(np.arange(len(n)), n)
                at = np.arange(len(found)) - first[owner]
                fixed = np.concatenate([[0], np.cumsum(canon == words)])
                start = np.minimum(bounds[owner] + at, len(words) - WINDOW)
                # a window of placeholders alone says nothing
                keep = (np.diff(bounds)[owner] >= WINDOW) & (fixed[start + WINDOW] - fixed[start] >= WINDOW // 2)
                if wanted is not None:
                    keep &= wanted[found % _U(CELLS)]
                if seen is not None:
                    keep &= found != seen
                seen = found
                keep = np.flatnonzero(keep)
                if len(keep):
                    parts = start[keep][:, None] + np.arange(WINDOW)
                    slots = np.where(canon[parts] != words[parts], words[parts], _U(0)).view(np.int64)
                    slots = pa.ListArray.from_arrays(pa.array(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32)),
                                                     pa.array(slots.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(owner[keep])), pa.array(at[keep]),
                         pa.array(found[keep].view(np.int64)), slots], ["id", "at", "window", "slots"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, least_words: int = 13, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find documents that hold a benchmark item or a re-parameterised copy of it.

    Numbers, names and units become typed placeholders in both tables (names are told by capitals, and also as words
    that the benchmark never has in lower case), and the windows of eight template words are
    joined by hash.  A document holds an item where windows at the same distance from each other cover at least
    ``least_words`` words (or the whole item, if it is shorter), and where the placeholders are filled
    consistently: one value of the item always became the same value in the document.  A table of fixed size, made
    from the benchmark's windows, keeps nearly all other windows of the documents out of the join.

    Returns one row per document and item: both ids, ``n_words`` (covered words), ``doc_word`` and ``item_word``
    (where the cover starts, from 0), ``n_slots`` (different filled values) and ``verbatim`` (all filled as in the
    item).  Items of fewer than eight words are too short to tell a copy from chance and are not searched.  Null
    and empty texts match nothing; repeated rows of a document or an item count once; other columns are ignored.
    """
    def schema(id_type):
        return T.StructType([T.StructField("id", id_type), T.StructField("at", T.LongType()),
                             T.StructField("window", T.LongType()), T.StructField("slots", T.ArrayType(T.LongType()))])

    texts = benchmark.select(benchmark[item_col].alias("id"), benchmark[item_text_col].alias("text")).distinct()
    ordinary = texts.mapInArrow(_ordinary_words, "word long").distinct().toPandas()["word"].to_numpy(np.int64).view(_U)
    items = (texts.mapInArrow(_windows(ordinary, None), schema(benchmark.schema[item_col].dataType)))
    cells = items.select(F.col("window").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).distinct().toPandas()
    wanted = np.zeros(CELLS, bool)  # at most CELLS cells come from the benchmark, whatever its size
    wanted[cells["cell"].to_numpy(np.int64)] = True
    windows = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
               .mapInArrow(_windows(ordinary, wanted), schema(docs.schema[id_col].dataType)))

    sizes = items.groupBy("id").agg(F.countDistinct("at").alias("item_windows"))
    items = items.join(sizes, "id").select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window",
                                           F.col("slots").alias("item_slots"), "item_windows")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0)
    found = (windows.join(items, "window")
             .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.countDistinct("item_at").alias("n"), F.min("at").alias("doc_word"),
                  F.min("item_at").alias("item_word"), F.first("item_windows").alias("item_windows"),
                  F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled")))
    values = F.array_distinct(F.transform("filled", lambda s: s["item_slots"]))
    found = found.where((F.size("filled") == F.size(values))
                        & (F.col("n") >= F.least(F.lit(least_words - WINDOW + 1), "item_windows")))
    best = found.groupBy("id", "item").agg(F.max(F.struct(
        "n", -F.col("doc_word"), "item_word", F.size("filled").alias("n_slots"),
        F.forall("filled", lambda s: s["item_slots"] == s["slots"]).alias("verbatim"), "doc_word")).alias("m"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col),
                       (F.col("m.n") + WINDOW - 1).alias("n_words"), "m.doc_word", "m.item_word",
                       F.col("m.n_slots").cast("long").alias("n_slots"), "m.verbatim")
