"""Exact similarity join of documents by the Jaccard distance of their word shingles."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shuffle_partitions
from .common import Scratch, byte_slices, utf8
from .graph import components
from .hashing import BYTE_CODES, Substrings, mix, shingles, word_bounds

_U = np.uint64
PIVOTS = 512  # documents of a region that its others are compared with in one pass
MORE = 64  # times as many components are pivots in each of the first passes, while fewer and fewer are left
FIRST = 16  # regions of each set are known everywhere, so that two sets are compared in one of their regions only
LARGE = 8  # times PIVOTS are the members of a region that is divided
PARTS = 128  # of the shingles, by hash, whose sizes bound the difference of two sets from below
SAMPLED = 5 / 16  # of all shingles, by hash, are counted first; more than the share that may differ
CELLS = 1 << 21  # of the table that tells which documents' sets may have partners
ROWS = 1 << 21  # that the array code of one task sorts at a time

# Words are everything between ASCII white space; A-Z count as a-z.
_IN_WORD = np.array([b not in (32, *range(9, 14)) for b in range(256)])
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]


def _sets(batch: pa.RecordBatch, size: int):
    """The sorted distinct shingles of each text of a batch, and a 64-bit key of each set (0: empty)."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, bounds = word_bounds(data, offsets, _IN_WORD)
    found, bounds = shingles(Substrings(data, _CODES).hash(starts, ends), bounds, size)
    sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    n = np.array([len(s) for s in sets], np.int64)
    keys = np.zeros(len(sets), _U)
    full = np.flatnonzero(n)
    if len(full):
        flat = np.concatenate([sets[i] for i in full])
        keys[full] = mix(np.add.reduceat(mix(flat ^ _U(0x5BF03635)), np.cumsum(n[full]) - n[full]) + n[full].astype(_U))
    return sets, n, keys.view(np.int64)


def _sampled(shingles_: np.ndarray) -> np.ndarray:
    return shingles_ % _U(1 << 16) < _U(int(SAMPLED * (1 << 16)))


def _describe(size: int, percent: int, sample: bool = False):
    """Per text its set's key and size, and how many of its sampled shingles must be shared if it has a partner.

    With ``sample``, the first text of each distinct set of a task also has the sampled shingles.
    """
    def run(batches):
        seen = {0}
        for batch in byte_slices(batches, "text"):
            sets, n, keys = _sets(batch, size)
            found = [s[_sampled(s)] for s in sets]
            sampled = np.array([*map(len, found)], np.int64)
            columns = {"id": batch.column("id"), "n": pa.array(n), "set": pa.array(keys),
                       "least": pa.array(sampled - n * (100 - percent) // 100)}
            if sample:
                columns["items"] = pa.array([s.tobytes() if k not in seen and not seen.add(k) else None
                                             for s, k in zip(found, keys.tolist())], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _describe_and_sample(texts: DataFrame, size: int, percent: int) -> DataFrame:
    return texts.mapInArrow(_describe(size, percent, sample=True), T.StructType([
        texts.schema["id"], *(T.StructField(c, T.LongType()) for c in ("n", "set", "least")),
        T.StructField("items", T.BinaryType())]))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return starts, np.diff(np.append(starts, len(values)))


def _shared(batches):
    """Each row (shingle, set) whose shingle is in other sets too.

    Rows are sorted up to ``ROWS`` at a time.  Of each shingle only one row is held, with a mark if it has been given
    out, so that a shingle may be in any number of sets.  A set that comes again much later may be given out again.
    """
    held, new, waiting = np.zeros((3, 0), np.int64), [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            new.append(np.stack([batch.column("shingle").to_numpy(), batch.column("set").to_numpy(),
                                 np.zeros(batch.num_rows, np.int64)]))
            waiting += batch.num_rows
        if not waiting or batch is not None and waiting < ROWS:
            continue
        rows, new, waiting = np.concatenate([held, *new], 1), [], 0
        order = np.argsort(rows[0])
        starts, times = _runs(rows[0, order])
        alone = rows[:, order[starts[times == 1]]]
        rows = rows[:, order[np.repeat(times > 1, times)]]
        rows = rows[:, np.lexsort((-rows[2], rows[1], rows[0]))]
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0))[:rows.shape[1]]]
        starts, sets = _runs(rows[0])
        several = sets > 1
        several |= rows[2, starts] > 0  # a marked row that only came again
        found = rows[:2, np.repeat(several, sets) & (rows[2] == 0)]
        rows = rows[:, starts]
        rows[2] = several
        held = np.concatenate([alone, rows], 1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["shingle", "set"])


def _bring(size: int, needed: np.ndarray):
    """The shingles of the sets of the documents that may be needed, once per task."""
    def run(batches):
        seen = set()
        wanted = (batch.filter(pa.array(needed[batch.column("cell").to_numpy()])) for batch in batches)
        for batch in byte_slices(wanted, "text"):
            sets, n, keys = _sets(batch, size)
            take = [i for i in np.flatnonzero(n) if keys[i] not in seen and not seen.add(keys[i])]
            if take:
                parts = [np.minimum(np.bincount((sets[i] >> _U(57)).astype(np.int64), minlength=PARTS), 65535)
                         .astype("<u2").tobytes() for i in take]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[take]), pa.array(n[take]), pa.array(parts), pa.array([sets[i].tobytes() for i in take])],
                    ["set", "n", "parts", "items"])
    return run


def _list_items(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            items = part.column("items").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(b"".join(items), np.int64)),
                 pa.array(np.repeat(part.column("set").to_numpy(), [len(i) // 8 for i in items]))], ["shingle", "set"])


def _overlap(batches):
    """Sizes of the intersection and union of each pair."""
    for batch in batches:
        last, one, both, all_ = None, None, [], []
        for a, own, other in zip(*(batch.column(c).to_pylist() for c in ("a", "own", "other"))):
            if a != last:
                last, one = a, np.frombuffer(own, _U)
            two = np.frombuffer(other, _U)
            same = len(np.intersect1d(one, two, assume_unique=True))
            both.append(same)
            all_.append(len(one) + len(two) - same)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(both, pa.int64()),
                                          pa.array(all_, pa.int64())], ["a", "b", "both", "all"])


def _difference(n: int, percent: int) -> float:
    """The most shingles in which linked sets of ``n`` shingles together can differ."""
    return n * (100 - percent) / (100 + percent)


def _probe_regions(percent: int, pivots: int):
    """Compare the members of each region with one member each of its first ``pivots`` components.

    Of every other component, only the member nearest to a pivot goes on to the exact comparison.  One link joins two
    components, and all their other pairs are then not needed.
    """
    def run(batches):
        region = component = None
        held, about = np.zeros((pivots, PARTS), np.int64), np.zeros((pivots, 2), np.int64)
        nearest, member, count = np.zeros(pivots, np.int64), np.zeros(pivots, np.int64), 0
        far = np.iinfo(np.int64).max
        for batch in batches:
            pairs = set()

            def close():
                pairs.update((int(min(p, s)), int(max(p, s))) for p, s, d in zip(about[:, 0], member, nearest) if d < far)
                nearest[:] = far

            nearest[:] = far
            for r, s, n, c, parts in zip(*(batch.column(x).to_pylist() for x in ("region", "set", "n", "component", "parts"))):
                if r != region or c != component:
                    close()
                    x = np.frombuffer(parts, "<u2").astype(np.int64)
                    count = 0 if r != region else min(count + opened, pivots)
                    region, component, opened = r, c, count < pivots
                    if opened:
                        held[count], about[count] = x, (s, n)
                elif count:
                    x = np.frombuffer(parts, "<u2").astype(np.int64)
                if count:
                    apart = np.abs(held[:count] - x).sum(1)
                    nearer = np.flatnonzero((apart <= _difference(about[:count, 1] + n, percent) + 1e-6)
                                            & (apart < nearest[:count]))
                    nearest[nearer], member[nearer] = apart[nearer], s
            close()
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sorted(pairs))], ["a", "b"])
    return run


def _divide_regions(percent: int):
    """Compare the members of each region with its first ``PIVOTS``; the others are left for the next level.

    Sets are points whose distance is the number of shingles in which they differ; the sizes of their parts bound
    it from below.  Pairs of different components that may link go on to the exact comparison (region null), unless
    both sets are known to meet in an earlier region too.
    The largest component of a region comes last, and once all others have been pivots, the region is done.
    Members beyond the pivots stay in their region or, if it is large, are put into rings by their distances to
    the empty set and to the first pivot.  By the triangle inequality, partners lie in the same ring or the next
    one, and each member also joins the next rings.
    """
    step = np.log(100 / percent)

    def run(batches):
        region = last = None
        held, about = np.zeros((PIVOTS, PARTS), np.int64), np.zeros((PIVOTS, 3), np.int64)
        places = [frozenset()] * PIVOTS
        for batch in batches:
            pairs, rest = set(), []
            columns = [batch.column(c).to_pylist()
                       for c in ("region", "set", "n", "component", "parts", "size", "others", "first")]
            for r, s, n, c, parts, members, others, first in zip(*columns):
                if r != region:
                    region, last, count = r, None, 0
                if s == last:
                    continue
                last = s
                x = np.frombuffer(parts, "<u2").astype(np.int64)
                apart = np.abs(held[:count] - x).sum(1)
                near = (apart <= _difference(about[:count, 1] + n, percent) + 1e-6) & (about[:count, 2] != c)
                first = frozenset(first)
                for i in np.flatnonzero(near).tolist():
                    if min(first & places[i], default=r) >= r:
                        p = int(about[i, 0])
                        pairs.add((min(p, s), max(p, s)))
                if count < min(PIVOTS, others):
                    held[count], about[count], places[count] = x, (s, n, c), first
                    count += 1
                elif others <= PIVOTS:
                    continue
                elif members <= LARGE * PIVOTS:
                    rest.append((r, s, n))
                else:
                    ring = int(np.log(n) / step + 1e-9)
                    for i in (ring, ring + 1):
                        width = _difference(2 * (100 / percent) ** (i + 1), percent) + 1
                        near = int(apart[0] / width)
                        rest += [(hash((r, i, j)), s, n) for j in (near, near + 1)]
            rows = [(None, a, b) for a, b in sorted(pairs)] + rest
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["region", "a", "b"])
    return run


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of regions with several components; ``others`` of them are not in the region's largest one."""
    named = members.join(labels, "set")
    regions = (named.groupBy("region", "component").agg(F.count("*").alias("own")).groupBy("region")
               .agg(F.sum("own").alias("size"), F.max(F.struct("own", "component")).alias("most"))
               .select("region", "size", (F.col("size") - F.col("most.own")).alias("others"),
                       F.col("most.component").alias("most")).where("others > 0"))
    return named.join(regions, "region").select("region", "set", "component", "size", "others",
                                                (F.col("component") == F.col("most")).alias("last"))


def _candidates(texts: DataFrame, described: DataFrame, shingle_words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The sets that may have a partner, with their shingles and parts.

    A set can hold only a few shingles that a linked set lacks.  If more of its sampled shingles are in no other set,
    it is alone.  Only the texts of the others are read again, one for each set.  All are if ``described`` comes without
    the sampled shingles.
    """
    sampled = described if "items" in described.columns else _describe_and_sample(texts, shingle_words, percent)
    sampled = sampled.where("items is not null")
    size = sampled.agg(F.sum(F.octet_length("items"))).first()[0] or 0
    parts = size // 8 // ROWS
    many = [parts] if parts > shuffle_partitions(texts.sparkSession) else []
    shared = (sampled.select("set", "items").mapInArrow(_list_items, "shingle long, set long").repartition(*many, "shingle")
              .mapInArrow(_shared, "shingle long, set long").groupBy("set").agg(F.count("*").alias("shared")))
    least = described.where("n > 0").groupBy("set").agg(F.first("least").alias("least"), F.min("id").alias("id"))
    wanted = scratch.table(least.join(shared, "set", "left").where("coalesce(shared, 0) >= least").select("set", "id"),
                           "wanted")
    cell = F.xxhash64("id").bitwiseAND(F.lit(CELLS - 1)).alias("cell")
    cells = wanted.select(cell).distinct().toPandas()
    needed = np.zeros(CELLS, bool)  # at most CELLS cells
    needed[cells["cell"].to_numpy(np.int64)] = True
    brought = texts.select("text", cell).mapInArrow(_bring(shingle_words, needed),
                                                    "set long, n long, parts binary, items binary")
    items = scratch.table(brought.join(wanted, "set", "semi").groupBy("set").agg(
        *[F.first(c).alias(c) for c in ("n", "parts", "items")]), "items")
    scratch.drop("wanted")
    return items


def _regions(items: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The regions (single shingles) in which linked sets meet, and their members.

    The shingles of each set are put into one global order, those of the fewest sets first, so that a passage that
    many otherwise different texts hold makes no large region.  Two linked sets share one of their first shingles,
    and for the smaller one it is among even fewer.  Regions with the same members are one.
    """
    shared = (items.select("set", "items").mapInArrow(_list_items, "shingle long, set long")
              .withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1"))
    own = Window.partitionBy("set")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "shingle")) - 1
    members = scratch.table(
        shared.join(items.select("set", "n"), "set").withColumn("place", place)
        .where(F.col("place") <= F.col("n") * (100 - percent) / 100)
        .select(F.col("shingle").alias("region"), "set", (F.col("place") <= _difference(F.col("n"), percent)).alias("early")),
        "members")
    hashes = [F.bit_xor(F.xxhash64("set", F.lit(i))).alias(f"hash{i}") for i in (0, 1)]
    regions = (members.groupBy("region").agg(F.count("*").alias("size"), F.max("early").alias("early"), *hashes)
               .where("size > 1 and early").groupBy("size", "hash0", "hash1").agg(F.min("region").alias("region")))
    return members.join(regions.select("region"), "region").select("region", "set")


def _linked(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    sets = items.select("set", "items")
    return (pairs.join(sets.toDF("b", "other"), "b").join(sets.toDF("a", "own"), "a")
            .select("a", "b", "own", "other").mapInArrow(_overlap, "a long, b long, both long, all long")
            .where(F.col("both") * 100 >= F.col("all") * percent).select("a", "b"))


def jaccard_classes(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group the documents whose shingle sets are linked by a Jaccard similarity of ``percent`` / 100 or more.

    The join works in the metric space of the Jaccard distance and finds every link between different sets:

    1. Random documents all have the distance 1, so whole documents would be poor first pivots.  Single shingles that
       several sets hold are the first pivots, and each set lies in the regions of a few of them.  Sets that share
       too little with all others together are left out before.
    2. In each region, documents are pivots: all others are compared with the first one, which links most groups.
       Further passes link whole components by their nearest documents.
    3. Regions that still have documents of different components go through all pivots, and are divided by
       the distances to a pivot.  By the triangle inequality, partners differ there by no more than the link
       distance, so documents near a border also join the next part.  This repeats until no document is left over.

    Equal sets are one member throughout, and large groups are compared with their pivots only, so the work grows
    with the members of a group, not with its pairs.  Shingles and sets are told apart by 64-bit hashes.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id`` (the smallest id that is reachable
    by links, itself included).  A text with fewer words than a shingle has them as its only one; a null text or
    one without words has an empty set and is linked with nothing.  Other columns are ignored; an empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sampled = scratch.table(_describe_and_sample(texts, shingle_words, percent), "sampled")
    items = _candidates(texts, sampled, shingle_words, percent, scratch)
    described = scratch.table(sampled.select("id", "n", "set"), "sets")
    scratch.drop("sampled")
    members = _regions(items, percent, scratch)
    labels = items.select("set", F.col("set").alias("component"))
    level, pivots = 0, 1
    while True:
        mixed = scratch.table(_mixed(members, labels), f"mixed{level}")
        scratch.drop(f"compared{level - 1}" if level else "members")
        if level:
            scratch.drop(f"mixed{level - 1}")
        if mixed.isEmpty():
            break
        rows = mixed.join(items.select("set", "n", "parts"), "set")
        if pivots >= PIVOTS:
            rows = rows.join(mixed.groupBy("set").agg(
                F.slice(F.array_sort(F.collect_set("region")), 1, FIRST).alias("first")), "set")
        rows = (rows.repartition("region")
                .sortWithinPartitions("region", "last", F.xxhash64("component", F.lit(level)), "component",
                                      F.xxhash64("set", F.lit(level)), "set"))  # other pivots in each pass
        if pivots < PIVOTS:
            pairs, members = rows.mapInArrow(_probe_regions(percent, pivots), "a long, b long"), mixed.select("region", "set")
        else:
            compared = scratch.table(rows.mapInArrow(_divide_regions(percent), "region long, a long, b long"),
                                     f"compared{level}")
            pairs = compared.where("region is null").select("a", "b")
            members = compared.where("region is not null").select("region", F.col("a").alias("set"))
        found = scratch.table(_linked(pairs.distinct(), items, percent), f"links{level}")
        pivots *= MORE
        if not found.isEmpty():
            ends = [labels.toDF(c, f"component_{c}") for c in ("a", "b")]
            merged = components(found.join(ends[0], "a").join(ends[1], "b").select(
                F.col("component_a").alias("a"), F.col("component_b").alias("b")), scratch, f"merged{level}")
            labels = scratch.table(labels.join(merged.toDF("component", "lowest"), "component", "left").select(
                "set", F.coalesce("lowest", "component").alias("component")), f"labels{level}")
        level += 1

    first = (described.where("n > 0").groupBy("set").agg(F.min("id").alias("id")).join(labels, "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = first.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = scratch.table(first.join(smallest, "component").select("set", "component_id"), "classes")
    scratch.drop("items")
    return described.join(classes, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
