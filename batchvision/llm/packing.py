"""Pack whole documents into token sequences of one length, similar documents next to each other."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import sequence_within
from .common import Scratch, byte_slices, utf8
from .hashing import BYTE_CODES, Substrings, word_bounds

DIMS, BITS = 4, 8  # of the cube that the curve fills
_SLOTS = 1 << 21  # of the table of known words; it starts anew when half full
_IN_WORD = np.array([b not in (32, *range(9, 14)) for b in range(256)])
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]
# Letters, and ASCII punctuation after them: tokens do not reach from one to the other.
_ENDED = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~]+)")


class _WordEncoder:
    """Encodes texts word by word and remembers each word's ids in a hash table of arrays.

    The tokenizer drops white space, and no token reaches over it, so a text's ids are those of its words in order.
    Case does not matter to it either, but for the names of special tokens.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)  # 0: free
        self.first = np.zeros(_SLOTS, np.int32)
        self.count = np.zeros(_SLOTS, np.int32)
        self.pool = np.zeros(1 << 20, "<u4")
        self.pooled = self.words = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or of the free place where its search ends."""
        slots = (keys % np.uint64(_SLOTS)).astype(np.int64)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % _SLOTS
            there = self.keys[slots[open_]]
            open_ = open_[(there != keys[open_]) & (there != 0)]
        return slots

    def _ids(self, words: list[str]) -> list[list[int]]:
        """The ids of new words: letters with the vocabulary alone, all else with every step of the tokenizer."""
        out, parts, rest = [], {}, []
        for word in words:
            match = _ENDED.fullmatch(word)
            pieces = match.groups() if match and match[1].lower().isalpha() else (word,)
            for piece in pieces:
                if piece not in parts:
                    low = piece.lower()
                    if low.isalpha() and "\u03a3" not in piece and is_normalized("NFC", piece):
                        parts[piece] = [t.id for t in self.tokenizer.model.tokenize(self.split(low)[0][0])]
                    else:
                        parts[piece] = None
                        rest.append(piece)
            out.append(pieces)
        for piece, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            parts[piece] = e.ids
        return [parts[p[0]] if len(p) == 1 else parts[p[0]] + parts[p[1]] for p in out]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = self._ids(words)
        count = np.array([len(i) for i in ids])
        flat = np.array([i for own in ids for i in own], "<u4")
        while self.pooled + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.pooled:self.pooled + len(flat)] = flat
        first = self.pooled + np.cumsum(count) - count
        self.pooled += len(flat)
        self.words += len(keys)
        left = np.arange(len(keys))
        while len(left):  # where several words want one free place, one gets it and the others search on
            slots, one = np.unique(self._find(keys[left]), return_index=True)
            got = left[one]
            self.keys[slots], self.first[slots], self.count[slots] = keys[got], first[got], count[got]
            left = np.delete(left, one)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and the number of ids of each."""
        if self.words > _SLOTS // 2:
            self.clear()
        data, offsets = utf8(column)
        starts, ends, bounds = word_bounds(data, offsets, _IN_WORD)
        special = b"<|" in data.tobytes()
        keys = Substrings(data, BYTE_CODES if special else _CODES).hash(starts, ends)
        slots = self._find(keys)
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            new = new[np.unique(keys[new], return_index=True)[1]]
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])])
            slots = self._find(keys)
        count = self.count[slots].astype(np.int64)
        ends = np.cumsum(count)
        flat = self.pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[slots] - ends + count, count)]
        ends = np.concatenate([[0], ends])[bounds]
        return np.insert(flat, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _WordEncoder:
    """One encoder for all tasks of a worker process, so that it keeps the words it knows."""
    return _WordEncoder(tokenizer)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (a row of whole numbers below 2**bits) on the Hilbert curve through the cube."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(t)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _directions(size: int) -> np.ndarray:
    """A fixed direction in the cube for each token id, by a hash of the id."""
    h = np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return np.stack([((h >> np.uint64(8 * i)) & np.uint64(1)).astype(np.float32) * 2 - 1 for i in range(DIMS)], 1)


def encode_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int = 1, text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """Token ids (with ``end_id`` after them) and the curve key of every document.

    A document's vector is the sum of its ids' hashed directions, scaled by the root of its length; equal and
    nearly equal texts thus have equal or near keys.  Returns id, row, key, n and ids (binary, 16 or 32 bits each).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    id_type = docs.schema[id_col].dataType

    def run(batches):
        encoder = _encoder(tokenizer)
        directions = _directions(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        kind = "<u2" if len(directions) <= 1 << 16 else "<u4"
        for batch in byte_slices(batches, "text"):
            if not batch.num_rows:
                continue
            flat, n = encoder.encode(batch.column("text"), end_id)
            sums = np.add.reduceat(directions[flat], np.cumsum(n) - n, axis=0)
            spread = np.tanh(sums / np.sqrt(n)[:, None] / 2)
            key = hilbert_key(np.clip((spread + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1).astype(np.int64))
            flat = flat.astype(kind)
            ids = pa.Array.from_buffers(pa.binary(), len(n), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(n) * flat.itemsize]).astype(np.int32)),
                pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(key), pa.array(n), ids],
                ["id", "row", "key", "n", "ids"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("row", T.LongType()),
                           T.StructField("key", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
                       docs[text_col].alias("text")).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer_file: str, *, sequence_tokens: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens`` ids along a Hilbert curve.

    Documents are sorted over the whole table by their place on the curve and follow each other without a gap;
    sequences are cut from this stream, so only the last one needs padding.  Running sums over range-partitioned
    keys give every document its place in the stream, however many documents share one key.

    Returns one row per piece of a document: the id, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and (if ``with_ids``) ``ids``.  A null text counts as empty and is one ``end_id``.
    Repeated rows are packed each for itself; other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    encoded = scratch.table(encode_documents(docs, tokenizer_file, end_id=end_id, text_col=text_col, id_col=id_col),
                            "encoded")
    placed = sequence_within(encoded.select("key", "row", "n"), [], ["key", "row"], sum_cols=("n",))
    placed = placed.select("row", (F.col("run_sum_n").cast("long") - F.col("n")).alias("at"))

    def cut(batches):
        for batch in batches:
            out = []
            ids_of = batch.column("ids")
            for i, (doc, at, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "at", "n")))):
                ids, start = ids_of[i].as_buffer(), 0
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4")
                while start < n:
                    sequence, offset = divmod(at + start, sequence_tokens)
                    length = min(n - start, sequence_tokens - offset)
                    piece = ids[start:start + length]
                    out.append((doc, start, length, zlib.crc32(piece), n, sequence, offset,
                                piece.astype(np.int32) if with_ids else None))
                    start += length
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, to) for c, to in zip(zip(*out), types)], names)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64() if docs.schema[id_col].dataType == T.LongType() else None, *[pa.int64()] * 6,
             pa.list_(pa.int32())]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *[T.StructField(c, T.LongType()) for c in names[1:-1]],
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    pieces = encoded.select("id", "row", "n", "ids").join(placed, "row").mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")
