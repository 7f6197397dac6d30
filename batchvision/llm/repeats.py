"""Removal of passages that repeat across documents, exact to the byte, by sorting suffixes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, byte_slices, utf8, whole_groups
from .hashing import Substrings

_U = np.uint64
GRAM = 20  # bytes of an anchor
BUCKET_BYTES = 24 << 20  # of text whose anchors are compared in one group
FLUSH_BYTES = 32 << 20  # of text whose anchors a task gathers before it sends them
ID_CELLS = 1 << 21  # of the table that tells which documents may have shared anchors
_RUN = 32  # most starts of one segment


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """The anchor of every string of ``length`` bytes inside a text: its smallest hash of GRAM bytes.

    Equal strings have equal anchors, and neighbouring strings mostly share theirs.  Returns segments, each a text,
    first start, number of starts and anchor.
    """
    n = np.diff(offsets)
    starts = len(data) - length + 1
    if starts <= 0:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, _U)]
    low = Substrings(data).hash_all(GRAM)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:starts], low[span - width:span - width + starts])
    change = np.zeros(len(data) + 1, np.int8)
    long = n >= length
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(change[:starts], dtype=np.int8) > 0
    first = np.ones(starts, bool)
    first[1:] = low[1:] != low[:-1]
    first[offsets[:-1][long]] = True
    first = np.flatnonzero(first & inside | (inside & ~np.concatenate([[False], inside[:-1]])))
    text = np.searchsorted(offsets, first, "right") - 1
    count = np.minimum(np.append(first[1:], starts), offsets[text + 1] - length + 1) - first
    pieces = -(-count // _RUN)
    again = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, first, anchor = (np.repeat(x, pieces) for x in (text, first, low[first]))
    return text, first + _RUN * again, np.minimum(np.repeat(count, pieces) - _RUN * again, _RUN), anchor


def _address(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of an anchor and 32 bits that tell it from others there, as one number."""
    return ((anchor >> _U(32)) % _U(buckets)) << _U(32) | (anchor & _U(0xFFFFFFFF))


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)


def _shared(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; also tell which keys stand in more than one document."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = _runs(keys)
    n = np.diff(np.append(first, len(keys)))
    return keys, ids, np.repeat(ids[first] != ids[first + n - 1], n) if len(keys) else np.zeros(0, bool)


def _by_document(keys: np.ndarray, ids: np.ndarray) -> pa.Table:
    order = np.lexsort((keys, ids))
    keys, ids = keys[order], ids[order]
    first = _runs(ids)
    short = pa.array(keys.astype("<u4").view(np.int32))  # enough to find a document's own anchors again
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), short)
    return pa.table([pa.array(ids[first]), lists], ["id", "anchors"])


def _row(bucket: int, keys: np.ndarray, ids: np.ndarray) -> tuple:
    """Anchors grouped by document, so that a document's id is sent once."""
    order = np.argsort(ids, kind="stable")
    keys, ids = keys[order], ids[order]
    first = _runs(ids)
    size = np.diff(np.append(first, len(ids)))
    return bucket, keys.astype("<u4").tobytes(), ids[first].tobytes(), size.astype("<u4").tobytes()


def _send_anchors(length: int, buckets: int):
    """Anchors by bucket.  Each task sends an anchor once; documents that share it in the task are answered there."""
    def flush(held):
        keys, ids, shared = _shared(np.concatenate([k for k, _ in held]), np.concatenate([i for _, i in held]))
        once = _runs(keys)
        rows = []
        for part, kind in ((once, 0), (np.flatnonzero(shared), 1)):  # to be compared; known to be shared
            bucket = (keys[part] >> _U(32)).astype(np.int64)
            cuts = _runs(bucket)
            for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
                rows.append((*_row(int(bucket[a]), keys[part[a:b]], ids[part[a:b]]), kind))
        # known anchors need no comparison, so each part is answered by itself
        salt = [int.from_bytes(r[2][:8], "little") % 4096 if r[4] else 0 for r in rows]
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*rows)), pa.array(salt)],
                                          ["bucket", "anchors", "ids", "sizes", "known", "salt"])

    def run(batches):
        held, size = [], 0
        for batch in byte_slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            text, _, _, anchor = _anchors(data, offsets, length)
            if len(text):
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = np.concatenate([[True], (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])])
                ids = batch.column("id").to_numpy()
                held.append((_address(anchor[new], buckets), ids[text[new]]))
            size += len(data)
            if size >= FLUSH_BYTES and held:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)
    return run


def _unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The anchors and the document of each, from rows that :func:`_row` has made."""
    keys, ids, sizes = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind)
                        for c, kind in (("anchors", "<u4"), ("ids", np.int64), ("sizes", "<u4")))
    return keys.astype(_U), np.repeat(ids, sizes)


def _match_anchors(blocks: int):
    """The anchors of one bucket that stand in several documents, grouped by blocks of documents."""
    def run(group: pa.Table) -> pa.Table:
        keys, ids = _unpack(group)
        if not group.column("known")[0].as_py():
            keys, ids, shared = _shared(keys, ids)
            keys, ids = keys[shared], ids[shared]
        block = (ids.view(_U) % _U(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = _runs(block[order])
        rows = [_row(int(block[order[a]]), keys[order[a:b]], ids[order[a:b]])
                for a, b in zip(cuts, np.append(cuts[1:], len(block)))]
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                        ["block", "anchors", "ids", "sizes"])
    return run


def _maybe(wanted: np.ndarray):
    def run(batches):
        for batch in batches:
            keep = wanted[batch.column("id").to_numpy().view(_U) % _U(ID_CELLS)]
            if keep.any():
                yield batch.filter(pa.array(keep))
    return run


def _segments(length: int, buckets: int):
    """The parts of texts around shared anchors, each long enough for all strings that start in it."""
    def run(batches):
        for batch in byte_slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            text, first, count, anchor = _anchors(data, offsets, length)
            key = _address(anchor, buckets)
            short = key.astype("<u4").view(np.int32)
            lists = batch.column("anchors")
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            keep = np.zeros(len(text), bool)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if a < b and lists[i].is_valid:
                    keep[a:b] = np.isin(short[a:b], lists[i].values.to_numpy())
            keep = np.flatnonzero(keep)
            if not len(keep):
                continue
            size = count[keep] + length - 1
            ends = np.cumsum(size)
            take = np.arange(ends[-1]) + np.repeat(first[keep] - ends + size, size)
            parts = pa.Array.from_buffers(pa.binary(), len(keep), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data[take])])
            ids = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[keep].view(np.int64)), pa.array(ids[text[keep]]),
                 batch.column("row").take(pa.array(text[keep])), pa.array(first[keep] - offsets[text[keep]]), parts],
                ["anchor", "id", "row", "at", "part"])
    return run


def equal_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes in each group, deep-shallow: (order, first of each equal run).

    The shallow sort orders by group and the first 16 bytes.  Suffixes that agree so far go into blind tries: a
    trie skips the bytes in which all its members agree, and branches at the next eight bytes in which they differ,
    until the members of every leaf are equal.  All tries grow one level at a time together.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(_U)
    words = np.zeros(len(data), _U)
    for j in range(8):
        words = (words << _U(8)) | padded[j:j + len(data)]
    at = [*range(0, length - 8, 8), length - 8]
    order = np.lexsort((words[starts + at[1]], words[starts], group))
    s, g = starts[order], group[order]
    new = np.ones(len(s), bool)
    new[1:] = (g[1:] != g[:-1]) | (words[s[1:]] != words[s[:-1]]) | (words[s[1:] + at[1]] != words[s[:-1] + at[1]])
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in runs of two or more
    while len(open_):
        first = np.flatnonzero(new[open_])
        size = np.diff(np.append(first, len(open_)))
        s = starts[order[open_]]
        branch = np.full(len(first), -1)
        for k in range(len(at) - 1, 1, -1):
            w = words[s + at[k]]
            branch[np.minimum.reduceat(w, first) != np.maximum.reduceat(w, first)] = k
        differ = np.repeat(branch >= 0, size)
        open_ = open_[differ]
        if not len(open_):
            break
        trie = np.repeat(np.arange(len(first)), size)[differ]
        w = words[starts[order[open_]] + np.array(at)[np.repeat(branch, size)[differ]]]
        by = np.lexsort((w, trie))
        order[open_] = order[open_][by]
        w = w[by]
        new[open_[1:]] |= (trie[1:] != trie[:-1]) | (w[1:] != w[:-1])
    return order, np.flatnonzero(new)


def _removed_runs(length: int):
    """From all segments of an anchor, the runs of bytes that also stand in a document with a smaller id."""
    def run(batches):
        for table in whole_groups(batches, "anchor"):
            if not table.num_rows:
                continue
            column = table.column("part").combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(data, np.uint8)[:offsets[-1]]
            ids, at = table.column("id").to_numpy(), table.column("at").to_numpy()
            group = np.cumsum(np.diff(table.column("anchor").to_numpy(), prepend=0) != 0)
            count = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            order, first = equal_suffixes(data, offsets[owner] + place, group[owner], length)
            own = ids[owner[order]]
            least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(own))))
            gone = np.zeros(len(owner), bool)
            gone[order] = least < own
            where = np.flatnonzero(gone)
            if len(where):
                cut = np.concatenate([[True], (np.diff(where) > 1) | (np.diff(owner[where]) != 0)])
                a, b = where[cut], where[np.append(cut[1:], True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[a]]), table.column("row").combine_chunks().take(pa.array(owner[a])),
                     pa.array(at[owner[a]] + place[a]),
                     pa.array(at[owner[b]] + place[b] + length)], ["id", "row", "a", "b"])
    return run


def _keep_rest(batches):
    """Texts without their removed runs (lists of starts and ends in any order, overlapping or touching)."""
    for batch in byte_slices(batches, "text"):
        out = []
        for text, runs, copy in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    *(batch.column(c).to_pylist() for c in ("runs", "copy"))):
            runs = [{"a": 0, "b": len(text)}] if copy else runs
            text, kept, end, removed, spans = text or b"", [], 0, 0, []
            for a, b in sorted((r["a"], r["b"]) for r in runs or ()):
                if spans and a <= end:
                    end = spans[-1]["b"] = max(end, b)
                else:
                    spans.append({"a": a, "b": b})
                    end = b
            last = 0
            for s in spans:
                kept.append(text[last:s["a"]])
                removed += s["b"] - s["a"]
                last = s["b"]
            rest = b"".join([*kept, text[last:]])
            out.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.string(),
                 pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
            ["id", "row", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, *, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts in a document with a smaller id.

    1. Each string has an anchor, a short string inside it that its content alone determines.  Anchors are compared
       in buckets of bounded size; only those that several documents share go on.
    2. Around shared anchors, the texts' suffixes are sorted: shallow by their first bytes, then groups that still
       agree go into blind tries (see :func:`equal_suffixes`).  Equal neighbours are repeats.
    3. The repeats of each document are joined, and its text is cut.

    Strings are compared as they stand in the input and never reach over the end of a text.  ``id_col`` must be a
    whole number.  Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``spans`` (the removed runs
    as start and end bytes), ``kept_sha256`` and, with ``with_text``, ``kept`` (the rest; characters that a cut
    divides are dropped from it), then the columns of the input named in ``carry``.  A null text counts as empty.
    Rows with the same id are not compared with each other, and rows without an id with none; other columns are
    ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    texts = texts.where("id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    shared = (texts.mapInArrow(_send_anchors(length, buckets),
                               "bucket long, anchors binary, ids binary, sizes binary, "
                               "known long, salt long")
              .groupBy("bucket", "known", "salt")
              .applyInArrow(_match_anchors(buckets), "block long, anchors binary, ids binary, sizes binary")
              .groupBy("block").applyInArrow(lambda g: _by_document(*_unpack(g)), "id long, anchors array<int>"))
    # a copy of an earlier text needs no comparison: it goes as a whole
    texts = texts.withColumn("row", F.xxhash64("text"))
    same = ["row", "crc", "size"]
    keyed = texts.select("id", "row", F.crc32(F.encode("text", "UTF-8")).alias("crc"),
                         F.octet_length("text").alias("size")).where(F.col("size") >= length)
    first = keyed.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = (keyed.join(first, same).where("id > first").select("id", "row").distinct()
              .withColumn("copy", F.lit(True)))
    shared = scratch.table(shared.join(copies, "id", "full"), "shared")
    cells = shared.select(F.col("id").bitwiseAND(F.lit(ID_CELLS - 1)).alias("cell")).distinct().toPandas()
    wanted = np.zeros(ID_CELLS, bool)  # at most ID_CELLS cells
    wanted[cells["cell"].to_numpy(np.int64)] = True
    copy = F.coalesce(F.col("copy") & (F.col("row") == F.col("copied")), F.lit(False))
    affected = scratch.table(
        texts.mapInArrow(_maybe(wanted), texts.schema).join(shared.withColumnRenamed("row", "copied"), "id")
        .select("id", "text", "row", F.when(~copy, F.col("anchors")).alias("anchors"), copy.alias("copy")), "texts")
    scratch.drop("shared")
    runs = (affected.where("anchors is not null").select("id", "text", "row", "anchors")
            .mapInArrow(_segments(length, buckets), "anchor long, id long, row long, at long, part binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_removed_runs(length), "id long, row long, a long, b long")
            .groupBy("id", "row").agg(F.collect_set(F.struct("a", "b")).alias("runs")))
    runs = scratch.table(runs, "runs")
    changed = (affected.drop("anchors").join(runs, ["id", "row"], "left").where("copy or runs is not null").mapInArrow(
        _keep_rest, "id long, row long, n_bytes long, n_removed long, spans array<struct<a long, b long>>, "
                    "kept_sha256 string, kept string").drop("n_bytes"))
    if not with_text:
        changed = changed.drop("kept")
    changed = changed.dropDuplicates(["id", "row"])
    text = F.coalesce(docs[text_col], F.lit(""))
    own = docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(text).alias("row"),
                      F.octet_length(text).cast("long").alias("n_bytes"),
                      F.sha2(F.encode(text, "UTF-8"), 256).alias("own"), *([text.alias("text")] if with_text else []),
                      F.struct(*[docs[c] for c in carry]).alias("carried") if carry else F.lit(None).alias("carried"))
    out = own.join(changed, ["id", "row"], "left")
    return out.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<struct<a long, b long>>")).alias("spans"),
        F.coalesce("kept_sha256", "own").alias("kept_sha256"),
        *([F.coalesce("kept", "text").alias("kept")] if with_text else []), *[f"carried.{c}" for c in carry])
