"""Near-duplicate embeddings by NN-descent: a neighbour graph improved through neighbours of neighbours."""

from __future__ import annotations

import hashlib
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch, whole_groups
from .graph import components

BLOCK = 256  # vectors that are compared with each other at once
PLANES, TABLES = 14, 6  # random hyperplanes of a table, and tables, for the first neighbours
AUDITS = 8  # searches of all vectors before a recall that is still too low is an error


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(batches):
    """Vectors of length one as bytes, with a key; those that are null, zero or not finite are left out."""
    for batch in batches:
        ids, out = [], []
        for i, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist()):
            if v and None not in v:
                v = np.array(v, np.float64)
                top = np.abs(v).max()
                if np.isfinite(top) and top > 0:
                    v = v / top
                    ids.append(i)
                    out.append((v / np.sqrt(v @ v)).tobytes())
        keys = [hashlib.md5(v, usedforsecurity=False).digest() for v in out]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(out, pa.binary()), pa.array(keys, pa.binary())], ["id", "v", "key"])


def _codes(seed: int):
    """For each table, the side of its hyperplanes on which a vector lies."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch.column("v"))
            planes = np.random.default_rng(seed).standard_normal((v.shape[1], TABLES * PLANES))
            side = (v @ planes > 0).reshape(len(v), TABLES, PLANES)
            code = (side * (1 << np.arange(PLANES))).sum(2).astype(np.int64)
            code |= np.arange(TABLES) << PLANES
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.T.ravel()),
                 *(pa.concat_arrays([batch.column(c)] * TABLES) for c in ("id", "component", "v"))],
                ["code", "id", "component", "v"])
    return run


def _best(ids: np.ndarray, others: np.ndarray, sims: np.ndarray, k: int):
    """The k most similar others of each row of a similarity matrix."""
    k = min(k, sims.shape[1])
    top = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(ids)), k)
    s = sims[rows, top.ravel()]
    ok = s > -1.5
    return ids[rows][ok], others[top.ravel()][ok], s[ok]


def _edges(parts):
    a, b, s = (np.concatenate(c) for c in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(s)], ["a", "b", "sim"])


def _first_lists(k: int):
    """Neighbours of other components within blocks of vectors that follow each other in a table."""
    def run(batches):
        for batch in batches:
            out = []
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids, own, v = (part.column("id").to_numpy(), part.column("component").to_numpy(),
                               _matrix(part.column("v")))
                sims = np.where(own[:, None] == own, -2, v @ v.T)
                if len(ids) > 1:
                    out.append(_best(ids, ids, sims, k))
            if out:
                yield _edges(out)
    return run


def _local_joins(batches):
    """Compare the neighbours of each vector with each other; pairs of two components that improve a list go on."""
    for table in whole_groups(batches, "center"):
        center = table.column("center").to_numpy()
        ids, group, worst, new = (table.column(c).to_numpy() for c in ("id", "component", "worst", "new"))
        v = _matrix(table.column("v")) if len(ids) else None
        cuts = np.flatnonzero(np.diff(center, prepend=center[:1] - 1)) if len(ids) else []
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(ids)]):
            for s in range(a, b, BLOCK):  # a popular vector is the neighbour of many
                e = min(b, s + BLOCK)
                own, part, fresh = ids[s:e], group[s:e], new[s:e]
                if not fresh.any():
                    continue
                sims = v[s:e] @ v[s:e].T
                i, j = np.nonzero((sims > worst[s:e, None]) & (fresh[:, None] | fresh) & (part[:, None] != part))
                out.append((own[i], own[j], sims[i, j]))
        if out:
            yield _edges(out)


def _keep_nearest(edges: DataFrame, k: int) -> DataFrame:
    """The k nearest neighbours of each vector; a neighbour is new until it has been in the lists for one pass."""
    ranked = (edges.groupBy("a", "b").agg(F.max("sim").alias("sim"), F.min("new").alias("new"))
              .withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))))
    return ranked.where(F.col("place") <= k).drop("place")


def _compare(queries: list, threshold: float):
    """The true links of each query vector among all vectors, and those that lie in its component."""
    matrix = np.stack([np.frombuffer(r["v"], np.float64) for r in queries])
    ids = np.array([r["id"] for r in queries])
    own = np.array([r["component"] for r in queries])

    def run(batches):
        every, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                hit = (_matrix(batch.column("v")) @ matrix.T >= threshold)
                hit &= batch.column("id").to_numpy()[:, None] != ids
                every += hit.sum(0)
                found += (hit & (batch.column("component").to_numpy()[:, None] == own)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(every), pa.array(found)], ["id", "every", "found"])
    return run


def _measured_recall(labelled: DataFrame, threshold: float, rows: int) -> float:
    """The share of its links that a component's vector has inside the component, on average over components.

    Half of the query vectors come from different components of linked vectors, half from vectors without a link;
    each stands for its part of all components of its kind, so a large group counts no more than a pair.
    """
    one = labelled.groupBy("component").agg(F.min_by("id", F.xxhash64("id")).alias("id"),
                                            F.bool_or("linked").alias("linked"))
    sizes = {r["linked"]: r["count"] for r in one.groupBy("linked").count().collect()}
    picked = [r["id"] for kind in sizes for r in
              one.where(F.col("linked") == kind).orderBy(F.xxhash64("id")).limit(rows // 2).collect()]
    if not picked:
        return 1.0
    queries = labelled.where(F.col("id").isin(picked)).select("id", "v", "component", "linked").collect()
    taken = {kind: sum(r["linked"] == kind for r in queries) for kind in sizes}
    weight = {r["id"]: sizes[r["linked"]] / taken[r["linked"]] for r in queries}
    seen = (labelled.mapInArrow(_compare(queries, threshold), "id long, every long, found long").groupBy("id")
            .agg(F.sum("every").alias("every"), F.sum("found").alias("found")).where("every > 0").collect())
    total = sum(weight[r["id"]] for r in seen)
    return sum(weight[r["id"]] * r["found"] / r["every"] for r in seen) / total if seen else 1.0


def _count_links(threshold: float):
    """Links between a block of members and a block of the outer members of one component."""
    def run(group: pa.Table) -> pa.Table:
        inner = group.filter(pa.compute.invert(group.column("probe")))
        outer = group.filter(group.column("probe"))
        if not len(inner) or not len(outer):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64())], ["id", "n"])
        a, b = inner.column("id").to_numpy(), outer.column("id").to_numpy()
        m, n = inner.column("copies").to_numpy(), outer.column("copies").to_numpy()
        near = (_matrix(inner.column("v")) @ _matrix(outer.column("v")).T >= threshold) & (a[:, None] != b)
        core = inner.column("core").to_numpy()
        return pa.table([pa.array(np.concatenate([a[core], b])),
                         pa.array(np.concatenate([near[core] @ n, m @ near]).astype(np.int64))], ["id", "n"])
    return run


def _degrees(members: DataFrame, threshold: float) -> DataFrame:
    """The number of links of each member of a component, copies included, without listing the pairs of large groups.

    Members within half the link angle of the component's first vector are all linked with each other.  Only the
    others are compared one by one, in blocks, with all members of their component.
    """
    half = math.cos(math.acos(threshold) / 2) + 1e-12
    first = members.groupBy("component").agg(F.min_by("v", "id").alias("first"))

    def near_first(batches):
        for batch in batches:
            if batch.num_rows:
                core = np.einsum("ij,ij->i", _matrix(batch.column("v")), _matrix(batch.column("first"))) >= half
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "id", "copies", "v")),
                                                  pa.array(core)], ["component", "id", "copies", "v", "core"])

    placed = members.join(first, "component").mapInArrow(
        near_first, "component long, id long, copies long, v binary, core boolean")
    sizes = placed.groupBy("component").agg(F.sum(F.when(F.col("core"), F.col("copies"))).alias("n_core"),
                                            F.bool_and("core").alias("all_core"), F.count(F.lit(1)).alias("n"))
    placed = placed.join(sizes, "component")
    mixed = placed.where("not all_core").withColumn("blocks", F.ceil(F.col("n") / 1024).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    inner = mixed.select("component", "id", "copies", "v", "core", F.lit(False).alias("probe"), block.alias("x"),
                         F.explode(every).alias("y"))
    outer = mixed.where("not core").select("component", "id", "copies", "v", "core", F.lit(True).alias("probe"),
                                           F.explode(every).alias("x"), block.alias("y"))
    more = (inner.union(outer).groupBy("component", "x", "y").applyInArrow(_count_links(threshold), "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("more")))
    return placed.join(more, "id", "left").select("id", (
        F.when(F.col("core"), F.col("n_core")).otherwise(F.col("copies")) - 1 + F.coalesce("more", F.lit(0))).alias("n_links"))


def _search(units: DataFrame, near: DataFrame | None, seed: int, k: int, passes: int, scratch: Scratch,
            name: str) -> DataFrame:
    """The ``k`` nearest vectors of other components for each vector, by NN-descent.

    ``near`` has links inside components: they lead from one vector's neighbours to those of the next.
    """
    n = units.count()
    start = (units.mapInArrow(_codes(seed), "code long, id long, component long, v binary")
             .withColumn("mixed", F.xxhash64("code", "id"))
             .repartitionByRange(max(2, n * TABLES // 20_000), "code", "mixed")
             .sortWithinPartitions("code", "mixed").mapInArrow(_first_lists(k), "a long, b long, sim double")
             .withColumn("new", F.lit(True)))
    lists = scratch.table(_keep_nearest(start, k), f"{name}-0")
    for step in range(1, passes + 1):
        worst = lists.groupBy(F.col("a").alias("id")).agg(
            F.when(F.count(F.lit(1)) < k, -1.0).otherwise(F.min("sim")).alias("worst"))
        ways = lists.select("a", "b", "new")
        if near is not None:
            ways = ways.union(near.select("a", "b", F.lit(False)))
        around = (ways.select(F.col("a").alias("center"), F.col("b").alias("id"), "new")
                  .union(ways.select("b", "a", "new")).groupBy("center", "id").agg(F.max("new").alias("new")))
        aims = units.select("id", "component", "v").join(worst, "id", "left").withColumn(
            "worst", F.coalesce("worst", F.lit(-1.0)))
        found = (around.join(aims, "id").repartition("center").sortWithinPartitions("center")
                 .select("center", "id", "component", "worst", "new", "v")
                 .mapInArrow(_local_joins, "a long, b long, sim double").withColumn("new", F.lit(True)))
        lists = scratch.table(_keep_nearest(lists.withColumn("new", F.lit(False)).union(found), k), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        if lists.where("new").count() <= 0.002 * n * k:
            break
    return lists


def near_duplicates(vectors: DataFrame, *, threshold: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding", neighbours: int = 10, passes: int = 8, recall: float = 0.99,
                    audit_rows: int = 256) -> DataFrame:
    """Link vectors whose cosine similarity is ``threshold`` or more.

    Equal vectors are searched as one.  Every vector starts with its nearest neighbours among vectors on the same
    side of random hyperplanes.  In each pass, the neighbours of one vector are compared with each other, and lists
    keep the nearest; this ends when few lists change.  A list full of links may hide more, so the vectors with such
    lists are searched again, now for neighbours outside the components found so far, until no list is full: a
    group of any size is joined with all others that it has links to.  Then ``audit_rows`` vectors of
    different components are compared with all others: if less than ``recall`` of a vector's links lie within its
    component on average, lists are doubled and the search goes on with other hyperplanes; a recall that stays too
    low is an error.  In the end, links are counted over whole components, so lists do not limit a vector's links.

    Returns one row per input row: the id, ``n_links``, ``component_id`` (the smallest id that is reachable by
    links, itself included) and ``kept`` (whether that is the vector itself).  Vectors that are null, zero, or hold
    null or non-finite components are linked with nothing, and so are rows without an id.  ``id_col`` must be a
    unique whole number; other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("v"))
    keyed = rows.where("id is not null").mapInArrow(_unit_vectors, "id long, v binary, key binary")
    units = scratch.table(keyed.dropDuplicates(["id"]).groupBy("key", "v").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    labelled = todo = units.withColumn("component", F.col("id"))
    labels, near, k, audits = None, None, neighbours, 0
    for attempt in count():
        lists = _search(todo, near, attempt, k, passes, scratch, f"lists{attempt}")
        links = lists.where(F.col("sim") >= threshold)
        full = links.groupBy(F.col("a").alias("id")).count().where(F.col("count") >= k).select("id")
        pairs = links.select("a", "b")
        if labels is not None:
            pairs = pairs.union(labels.select("node", "component"))
            links = links.union(near)
        if labels is None or not lists.where(F.col("sim") >= threshold).isEmpty():
            labels = components(pairs, scratch, f"components{attempt}")
            near = scratch.table(_keep_nearest(links, k), f"near{attempt}")
            labelled = scratch.table(
                units.join(labels.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("linked", F.col("component").isNotNull())
                .withColumn("component", F.coalesce("component", "id")), f"labelled{attempt}")
        todo = scratch.table(labelled.join(full, "id", "left_semi"), f"full{attempt}")
        if len(todo.select("component").distinct().take(2)) == 2:
            continue
        reached = _measured_recall(labelled, threshold, audit_rows)
        if reached >= recall:
            break
        audits += 1
        if audits == AUDITS:
            raise RuntimeError(f"the search found {reached:.4f} of the links of a component on average, "
                               f"less than the recall of {recall} that was asked for")
        todo, k = labelled, 2 * k
    members = labelled.where("linked or copies > 1")
    counted = members.select("key", "id", "component").join(_degrees(members, threshold), "id").drop("id")
    counted = keyed.select("id", "key").dropDuplicates(["id"]).join(counted, "key").drop("key")
    out = rows.select("id").join(counted, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
