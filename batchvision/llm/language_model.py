"""Language-model scores from a log-frequency Bloom filter, next to exact unigram scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Scratch, byte_slices, utf8
from .hashing import BYTE_CODES, Substrings, mix, word_bounds

_U = np.uint64
PACK_BYTES = 16 << 20  # of text whose words a task gathers in one pack
BUCKET_BYTES = 24 << 20  # of text whose n-grams are counted in one group
BITS_PER_ENTRY, PROBES = 12, 6  # about 1 false answer in 250
END = mix(np.array([77], _U))[0]  # the token after the last word of a text

_IN_WORD = np.array([b not in (32, *range(9, 14)) for b in range(256)])
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts (words, then an end) and the number of tokens of each."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, bounds = word_bounds(data, offsets, _IN_WORD)
    return np.insert(Substrings(data, _CODES).hash(starts, ends), bounds[1:], END), np.diff(bounds) + 1


def _bigrams(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the first token of a text follows an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(_U)
    before[np.cumsum(lengths) - lengths] = END
    return mix(before * _U(0xD1342543DE82EF95) + tokens)


def _pack(batches):
    """Texts as packs: each has its distinct words, their counts in training texts, and all texts as word numbers."""
    def close(held):
        ids, training, lengths, tokens = (np.concatenate(c) for c in zip(*held))
        words, numbers = np.unique(tokens, return_inverse=True)
        counts = np.bincount(numbers[np.repeat(training, lengths)], minlength=len(words))
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (
            (TaskContext.get().partitionId() << 32) + serial, ids.astype("<i8").tobytes(), training.tobytes(),
            lengths.astype("<u4").tobytes(), numbers.astype("<u4").tobytes(), words.tobytes(),
            counts.astype("<u4").tobytes())], ["pack", "ids", "training", "lengths", "tokens", "words", "counts"])

    held, size, serial = [], 0, 0
    for batch in byte_slices(batches, "text"):
        if batch.num_rows:
            tokens, lengths = _tokens(batch)
            held.append((batch.column("id").to_numpy(), np.asarray(batch.column("training")), lengths, tokens))
            size += batch.column("text").nbytes
        if size >= PACK_BYTES:
            yield close(held)
            held, size, serial = [], 0, serial + 1
    if held:
        yield close(held)


def _cut(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted keys pass from one bucket to the next: buckets are equal ranges of the hash."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, _U)), [len(keys)]]).astype(int)


def _send_words(buckets: int):
    def run(batches):
        for batch in batches:
            for pack, words, counts in zip(*(batch.column(c).to_pylist() for c in ("pack", "words", "counts"))):
                cuts = _cut(np.frombuffer(words, _U), buckets)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x]) for x in (i, pack, words[8 * a:8 * b], counts[4 * a:4 * b])],
                        ["bucket", "pack", "words", "counts"])
    return run


def _sum_words(group: pa.Table) -> pa.Table:
    """Each pack's words with their counts in the whole corpus."""
    words = [np.frombuffer(w, _U) for w in group.column("words").to_pylist()]
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), "<u4")
    _, place = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    n = len(words)
    return pa.table([group.column("bucket"), group.column("pack"),
                     pa.array([total[place[b - len(w):b]].tobytes() for w, b in zip(words, ends)], pa.binary()),
                     pa.array([int(total.sum()), *[0] * (n - 1)]), pa.array([int((total > 0).sum()), *[0] * (n - 1)])],
                    ["bucket", "pack", "totals", "n_tokens", "n_words"])


def _ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word pairs and words of a pack, and the place of each token's pair and then of each word there."""
    words = np.frombuffer(row["words"], _U)
    lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
    pairs = _bigrams(words[np.frombuffer(row["tokens"], "<u4")], lengths)
    return np.unique(np.concatenate([pairs, mix(words)]), return_inverse=True)


def _send_ngrams(buckets: int):
    """A pack's n-grams with their counts in training texts; a bucket needs only the upper half of a hash."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, place = _ngrams(row)
                training = np.repeat(np.frombuffer(row["training"], bool), np.frombuffer(row["lengths"], "<u4"))
                n = np.bincount(place, np.concatenate([training, np.frombuffer(row["counts"], "<u4")]), len(keys))
                cuts = _cut(keys, buckets)
                short, n = ((keys * _U(buckets)) >> _U(32)).astype("<u4"), n.astype("<u4")
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x]) for x in (i, row["pack"], short[a:b].tobytes(), n[a:b].tobytes())],
                        ["bucket", "pack", "keys", "counts"])
    return run


def _places(short: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of an entry inside its bucket's segment, by double hashing."""
    h = mix((short.astype(_U) << _U(8)) + _U(level))
    a, b = h & _U(0xFFFFFFFF), (h >> _U(32)) | _U(1)
    return ((a[:, None] + b[:, None] * np.arange(PROBES, dtype=_U)) % _U(size)).astype(np.int64)


def _ask_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Enter n-grams into a segment of the filter and ask it for the level of each.

    An n-gram of level q (counts from 2**(q-1)) is entered once for each level up to q, and found by asking for one
    level after another until an answer is no.
    """
    size = int(levels.sum()) * BITS_PER_ENTRY // 64 * 64 + 64
    bits = np.zeros(size, bool)
    highest = int(levels.max(initial=0))
    for q in range(1, highest + 1):
        held = keys[levels >= q]
        for start in range(0, len(held), 1 << 18):
            bits[_places(held[start:start + (1 << 18)], q, size)] = True
    found = np.zeros(len(keys), np.uint8)
    for start in range(0, len(keys), 1 << 18):
        open_ = np.arange(start, min(start + (1 << 18), len(keys)))
        for q in range(1, highest + 1):
            open_ = open_[bits[_places(keys[open_], q, size)].all(1)]
            if not len(open_):
                break
            found[open_] = q
    return found


def _answer(group: pa.Table) -> pa.Table:
    """Count the n-grams of a bucket over all packs; each pack gets the filter's levels of its own."""
    parts = group.column("keys").to_pylist()
    keys, place = np.unique(np.frombuffer(b"".join(parts), "<u4"), return_inverse=True)
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), "<u4")
    levels = _ask_filter(keys, np.frexp(np.bincount(place, counts, len(keys)))[1])[place]
    ends = np.cumsum([len(p) // 4 for p in parts])
    return pa.table([group.column("bucket"), group.column("pack"),
                     pa.array([levels[b - len(p) // 4:b].tobytes() for p, b in zip(parts, ends)], pa.binary())],
                    ["bucket", "pack", "levels"])


def _joined(parts: list[dict], column: str, buckets: int, kind: type) -> np.ndarray:
    """The answers of all buckets in their order, for the sorted keys of a pack."""
    found = {r["bucket"]: r[column] for r in parts}
    return np.frombuffer(b"".join(found[i] for i in range(buckets)), kind)


def _score(buckets: int, segments: int, n: int, v: int, weight: float):
    """Exact unigram scores, and log probabilities from pair counts smoothed with the word's own probability."""
    def run(batches):
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                numbers = np.frombuffer(row["tokens"], "<u4")
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                first = np.cumsum(lengths) - lengths
                totals = _joined(row["totals"], "totals", buckets, np.int64)
                base = np.log10((totals + 0.5) / (n + 0.5 * (v + 1)))

                level = _joined(row["levels"], "levels", segments, np.uint8)[_ngrams(row)[1]]
                # the counts of a level reach from its lower end to twice that, the small ones being the most frequent
                count = np.where(level > 0, 2.0 ** (level - 1.0) * np.where(level > 1, 1.25, 1), 0.0)
                both, single = count[:len(numbers)], count[len(numbers):]
                alone = (single + 0.5) / (n + 0.5 * (v + 1))
                before = np.concatenate([[0], numbers[:-1]])
                before[first] = np.searchsorted(np.frombuffer(row["words"], _U), END)
                before = single[before]
                logs = np.log10((np.minimum(both, before) + weight * alone[numbers]) / (before + weight))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["ids"], "<i8")), pa.array(~np.frombuffer(row["training"], bool)),
                     pa.array(lengths), pa.array(np.add.reduceat((totals > 0).astype(np.int64)[numbers], first)),
                     pa.array(np.add.reduceat(base[numbers], first)), pa.array(np.add.reduceat(logs, first))],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bytes: int = 32 << 20, weight: float = 20.0) -> DataFrame:
    """Score all texts with a model of the texts for which ``training`` is true.

    Tokens are words between white space (A-Z as a-z) and one end per text.  The words and word pairs of all
    training texts are counted; their counts go, quantized, into a log-frequency Bloom filter.  The filter grows with
    them and is split by hash into segments of at most ``max_filter_bytes``, each held by one task, which answers for
    all texts.  Asking the filter for rising levels gives a count back, and ``weight`` times the word's own
    probability smooths it.

    Returns one row per input row: the id, ``held_out`` (not in training), ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (sum of log10 of smoothed exact unigram probabilities)
    and ``score`` (log10 of the model's probability of the text).  The counts that the filter gives back are rounded to
    powers of two, so the probabilities of all words after one word add up to about one, not exactly.  Null and empty texts have the end as their only
    token.  ``id_col`` must be a unique whole number, and rows without one are left out; other columns are ignored;
    an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       docs[text_col].alias("text")).where("id is not null")
    packs = scratch.table(rows.mapInArrow(_pack, "pack long, ids binary, training binary, lengths binary, "
                                                 "tokens binary, words binary, counts binary"), "packs")
    size = docs.agg(F.sum(F.octet_length(docs[text_col]))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    totals = scratch.table(
        packs.select("pack", "words", "counts")
        .mapInArrow(_send_words(buckets), "bucket long, pack long, words binary, counts binary").groupBy("bucket")
        .applyInArrow(_sum_words, "bucket long, pack long, totals binary, n_tokens long, n_words long"), "totals")
    n, v = totals.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # a token adds at most one entry for itself and one for its pair
    segments = max(buckets, 2 * n * BITS_PER_ENTRY // 8 // max_filter_bytes + 1)
    levels = scratch.table(
        packs.select("pack", "lengths", "training", "tokens", "words", "counts")
        .mapInArrow(_send_ngrams(segments), "bucket long, pack long, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(_answer, "bucket long, pack long, levels binary"), "levels")
    answers = [t.groupBy("pack").agg(F.collect_list(F.struct("bucket", c)).alias(c))
               for t, c in ((totals, "totals"), (levels, "levels"))]
    scored = (packs.drop("counts").join(answers[0], "pack").join(answers[1], "pack").drop("pack")
              .mapInArrow(_score(buckets, segments, n, v, weight), "id long, held_out boolean, n_tokens long, "
                                                                   "n_known long, base_score double, score double"))
    return scored.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
