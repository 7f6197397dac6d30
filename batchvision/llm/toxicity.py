"""Toxicity by compression distance: text that a dictionary of toxic text compresses better than ordinary text does."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import byte_slices

# Lower case, and everything in ASCII that is neither letter nor digit as a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
# A string at the end of both dictionaries and of every window.  It costs the same in both and makes the
# compressor write matches, which it would not do for a few bytes alone.
_CARRIER = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ#@~^"
_CLEAR_WINDOWS = 10  # windows that speak for toxicity are told apart up to this number
_CACHE = 400_000
_LEAST_SHARE = 0.15  # of the strongest fragment's evidence that others need


class ToxicityModel(NamedTuple):
    """Both dictionaries, the bytes (and share of a window) to be saved, and the probability by clear windows."""

    toxic: bytes
    ordinary: bytes
    min_saving: int
    min_share: float
    chance: tuple[float, ...]


def _fragments(words: set[bytes]) -> set[bytes]:
    return {b" " + w + b" " for w in words} | {b" " + w[:n] for w in words for n in (4, 5, 6, 8) if len(w) > n}


def _surplus(a: int, b: int, na: int, nb: int) -> float:
    """Log-likelihood ratio of a fragment being in ``a`` of ``na`` toxic and ``b`` of ``nb`` ordinary texts."""
    ea, eb = (a + b) * na / (na + nb), (a + b) * nb / (na + nb)
    return 2 * ((a * math.log(a / ea) if a else 0) + (b * math.log(b / eb) if b else 0))


def _compressors(model: ToxicityModel):
    import zstandard as zstd

    def one(text: bytes):
        data = zstd.ZstdCompressionDict(text + _CARRIER, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        return zstd.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False,
                                   write_dict_id=False)

    return one(model.toxic), one(model.ordinary)


class _Windows:
    """Counts the distinct windows of a text that the toxic dictionary compresses clearly better."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.toxic, self.ordinary = _compressors(model)
        self.known: dict[bytes, bool] = {}

    def clear(self, word: bytes) -> bool:
        window = b" " + word + b" " + _CARRIER
        saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return saved >= self.model.min_saving and saved >= self.model.min_share * len(word)

    def count(self, text: bytes) -> int:
        words = set(text.translate(_WORDS).split())
        if len(self.known) > _CACHE:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.clear(word)
        return sum(map(self.known.__getitem__, words))


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", rows_per_class: int = 2000) -> ToxicityModel:
    """Fit dictionaries and thresholds on the texts of at most ``rows_per_class`` toxic and as many ordinary labels.

    The rows are chosen by a hash of the id before any text is read; labels other than 0 and 1 are ignored.  The
    toxic dictionary holds the words and word beginnings that are much more frequent in toxic texts, the ordinary
    one the usual words of ordinary texts.  The share of toxic texts by number of clear windows, weighted to the
    classes' sizes in ``labels``, becomes the score; it never falls as that number rises.  Without rows of both
    classes every text gets the score 0.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
    sizes = {r["y"]: r["n"] for r in labels.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [labels.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for y in (0, 1)]
    texts = {0: [], 1: []}
    for r in (docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "id").orderBy("id", "text").toLocalIterator()):
        texts[r["y"]].append(r["text"].encode())
    if not texts[0] or not texts[1]:
        return ToxicityModel(b"", b"", 1, 0.0, (0.0,) * (_CLEAR_WINDOWS + 1))
    # thresholds are set on texts that the dictionaries were not made from, if there are enough
    apart = min(map(len, texts.values())) >= 12
    judged = {y: t[::3] if apart else t for y, t in texts.items()}
    texts = {y: [x for i, x in enumerate(t) if i % 3 or not apart] for y, t in texts.items()}
    n = {y: len(t) for y, t in texts.items()}
    words, parts = Counter(), {0: Counter(), 1: Counter()}
    for y in (0, 1):
        for text in set(texts[y]):
            own = set(text.translate(_WORDS).split())
            parts[y].update(_fragments(own))
            if y == 0:
                words.update(own)
    strength = {f: _surplus(c, parts[0][f], n[1], n[0]) for f, c in parts[1].items()
                if c >= 3 and c / n[1] > 4 * parts[0][f] / n[0]}
    least = max(12.0, _LEAST_SHARE * max(strength.values(), default=0))
    ranked = sorted((f for f, s in strength.items() if s >= least), key=lambda f: (-strength[f], -len(f), f))
    stems: list[bytes] = []
    for f in ranked:
        if not any(f.startswith(s) or s.startswith(f) for s in stems):
            stems.append(f)
    # the end of a dictionary is the cheapest to refer to, so the strongest parts come last
    whole = [f for f in ranked if f.endswith(b" ") and any(f.startswith(s) for s in stems)][:400]
    toxic = b"".join(whole[::-1]) + b"".join(s + b" " for s in stems[::-1])
    usual = b"".join(b" " + w + b" " for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:9000][::-1])
    best = None
    for saving, share in ((2, 0.35), (2, 0.5), (3, 0.35), (2, 0.25), (3, 0.25), (3, 0.0), (4, 0.0)):
        model = ToxicityModel(toxic[-16384:], usual[-32768:], saving, share, ())
        windows = _Windows(model)
        counts = {y: np.bincount([min(windows.count(t), _CLEAR_WINDOWS) for t in judged[y]],
                                 minlength=_CLEAR_WINDOWS + 1) * sizes[y] / len(judged[y]) for y in (0, 1)}
        # texts with at least k clear windows, against those with fewer
        hits, wrong = counts[1][::-1].cumsum()[::-1], counts[0][::-1].cumsum()[::-1]
        f1 = (2 * hits / (hits + wrong + sizes[1]))[1:].max()
        if best is None or f1 > best[0]:
            prior = sizes[1] / (sizes[0] + sizes[1])
            chance = (counts[1] + 0.5 * prior) / (counts[0] + counts[1] + 0.5)
            best = f1, model._replace(chance=tuple(float(x) for x in np.maximum.accumulate(chance)))
    return best[1]


def score(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.7) -> DataFrame:
    """Score whole texts with a fitted model.

    Every distinct word is a window: it is compressed with the ordinary and with the toxic dictionary, and it is
    clear if the toxic one saves enough bytes.  Returns one row per input row: the id, ``clear_windows``, ``score``
    (0 to 1) and ``predicted`` (1 from ``threshold`` on).  Null and empty texts have no clear window and get the
    score of such texts.  Repeated rows are scored each for itself; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType

    def run(batches):
        windows = _Windows(model)
        chance = np.array(model.chance)
        for batch in byte_slices(batches, "text"):
            n = np.array([windows.count(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()],
                         dtype=np.int64)
            p = chance[np.minimum(n, _CLEAR_WINDOWS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                [id_col, "clear_windows", "score", "predicted"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("clear_windows", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)
