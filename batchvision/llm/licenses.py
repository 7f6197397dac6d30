"""Search for short license notices, exact or with a few edits, in whole texts."""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import byte_slices


class Notice(NamedTuple):
    """A notice in lower-case words, its license label and the edits (characters) that a match may have."""

    words: str
    label: str
    edits: int = 0


# The short names of licenses, which must stand exactly.
NAMES = (Notice("mit license", "mit"), Notice("apache license", "apache"), Notice("general public license", "gpl"))
# Usual wordings of notices.
WORDINGS = (
    Notice("released under the mit license", "mit", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
    Notice("licensed under the apache license version 2 0", "apache", 4),
    Notice("licensed under the gnu general public license", "gpl", 4),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("mozilla public license", "mpl", 2),
    Notice("licensed under cc by", "cc", 1),
    Notice("creative commons attribution", "cc", 3),
)

# Word characters are digits, letters and everything beyond ASCII; all else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))

SPAN = T.StructType([T.StructField("label", T.StringType()), T.StructField("notice", T.StringType()),
                     T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
                     T.StructField("edits", T.IntegerType()), T.StructField("found", T.StringType())])


def _seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice cut into one part more than it may have edits, so that any match keeps one part unchanged."""
    text = f" {notice.words} ".encode()
    n = notice.edits + 1
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def _finder(notice: Notice):
    """A function that lists (start byte, end byte, edits) of a notice's places in a normalized text."""
    import regex

    text, seeds, k = f" {notice.words} ".encode(), _seeds(notice), notice.edits
    words = regex.escape(notice.words.encode(), special_only=True)
    fuzzy = regex.compile(rb"(?b)(?<= )(?:" + words + b"){e<=%d}(?= )" % k)

    def find(norm: bytes) -> list[tuple[int, int, int]]:
        found, starts = {}, []  # of places, in order

        def keep(a: int, b: int, edits: int) -> None:
            """Add a place, with its fewest edits, unless one that it overlaps is as good; exact places all count."""
            i = j = bisect_left(starts, b)
            while i and found[starts[i - 1]][0] > a:
                i -= 1
            near = [s for s in starts[i:j] if edits or found[s][1] or s == a]
            if all(found[s][1] > edits for s in near):
                for s in near:
                    del found[s]
                found[a] = b, edits
                starts[i:j] = sorted({a, *(s for s in starts[i:j] if s in found)})

        for offset, seed in seeds:
            at = norm.find(seed)
            while at >= 0:
                start = at - offset
                if start >= 0 and norm.startswith(text, start):
                    keep(start + 1, start + len(text) - 1, 0)
                elif k:
                    for m in fuzzy.finditer(norm, max(0, start - k), min(len(norm), start + len(text) + k + 1)):
                        keep(*m.span(), sum(m.fuzzy_counts))
                at = norm.find(seed, at + 1)
        return [(a, *found[a]) for a in starts]

    return find


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + WORDINGS, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Find every place of the given notices in each text.

    A notice that may have k edits is cut into k + 1 parts; by the pigeonhole principle every match keeps one of
    them unchanged.  These exact parts are searched first, and only the text around a hit goes to the regex
    library's bounded-error matching, which confirms the match from word border to word border and counts its edits.

    Returns one row per input row: the id, ``n_words`` and ``spans``, an array of (label, notice, first_word,
    last_word, edits, found) with words counted from 0.  Texts without a notice have an empty array; a null text
    counts as empty and has 0 words.  Repeated rows are searched each for itself; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType

    def run(batches):
        finders = [(n, _finder(n)) for n in notices]
        span_type = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                        ("last_word", pa.int64()), ("edits", pa.int32()), ("found", pa.string())]))
        for batch in byte_slices(batches, "text"):
            n_words, spans = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").translate(_WORDS).split()
                norm = b" " + b" ".join(words) + b" "
                n_words.append(len(words))
                found = []
                for notice, find in finders:
                    at, first = 0, -1
                    for a, b, edits in find(norm):
                        first += norm.count(b" ", at, a)
                        at = a
                        shown = norm[a:b]
                        found.append({"label": notice.label, "notice": notice.words, "first_word": first,
                                      "last_word": first + shown.count(b" "), "edits": edits,
                                      "found": shown.decode("utf-8", "replace")})
                spans.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, span_type)],
                [id_col, "n_words", "spans"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("n_words", T.LongType()),
                           T.StructField("spans", T.ArrayType(SPAN))])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)
