"""Shards of near equal size whose documents are alike: a k-d tree over the documents' metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch

CELLS = 4096  # cells of one dimension
TIES = 4096  # parts of a cell, by a hash of the row, where a cut falls into one cell


def category(col: Column | str) -> Column:
    """A dimension for values without an order: equal values share a cell."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(col), F.lit(CELLS - 1))).cast("int")


def magnitude(col: Column | str) -> Column:
    """A dimension for amounts: cells of equal ratio, about 0.5 % wide."""
    col = F.col(col) if isinstance(col, str) else col
    cell = F.floor(F.log2(F.greatest(col, F.lit(0)) + 1.0) * 130)
    return F.when(col.isNull(), 0).otherwise(F.least(cell + 1, F.lit(CELLS - 1))).cast("int")


def _node(cuts: dict, first: int, shards: int) -> Column:
    """The node that a row has reached after the cuts made so far."""
    if (first, shards) not in cuts:
        return F.lit(first)
    dim, cell, tie = cuts[first, shards]
    left = shards // 2
    right = (F.col(dim) > cell) | ((F.col(dim) == cell) & (F.col("tie") >= tie))
    return F.when(right, _node(cuts, first + left, shards - left)).otherwise(_node(cuts, first, left))


def _cuts(rows: DataFrame, dims: list[str], split: dict[int, float]) -> list[tuple[int, str, int, int]]:
    """For each node to be split, the widest dimension and the place of its weighted median (in cell and tie part).

    ``split`` gives the share of each node's bytes that its cut puts to the left.
    """
    spark = rows.sparkSession
    shares = spark.createDataFrame(list(split.items()), "node int, share double")
    rows = rows.where(F.col("node").isin(list(split)))
    by_cell = (rows.select("node", "size", F.posexplode(F.array(*dims)).alias("dim", "cell"))
               .groupBy("node", "dim", "cell").agg(F.sum("size").alias("size")))
    dim = Window.partitionBy("node", "dim")
    widths = by_cell.select("node", "dim", "cell", "size",
                            (F.max("cell").over(dim) - F.min("cell").over(dim)).alias("width"))
    best = F.max(F.struct("width", (-F.col("dim")).alias("first"))).over(Window.partitionBy("node"))
    widest = widths.select("*", best.alias("w"))
    ordered = Window.partitionBy("node").orderBy("cell")
    running = (widest.where(F.col("dim") == -F.col("w.first")).join(F.broadcast(shares), "node")
               .select("node", "dim", "cell", (F.sum("size").over(ordered) - F.col("size")).alias("before"), "size",
                       (F.sum("size").over(Window.partitionBy("node")) * F.col("share")).alias("goal")))
    found = (running.where((F.col("before") <= F.col("goal")) & (F.col("goal") < F.col("before") + F.col("size")))
             .select("node", "dim", F.col("cell").alias("at"), "before", "goal").collect())
    if not found:
        return []
    # the same inside the cells that are cut, by tie part
    cut = F.lit(False)
    for r in found:
        cut = cut | ((F.col("node") == r["node"]) & (F.col(dims[r["dim"]]) == r["at"]))
    parts = rows.where(cut).groupBy("node", "tie").agg(F.sum("size").alias("size"))
    parts = parts.select("node", "tie", (F.sum("size").over(Window.partitionBy("node").orderBy("tie"))
                                         - F.col("size") / 2).alias("middle"))
    goals = spark.createDataFrame([(r["node"], float(r["goal"] - r["before"])) for r in found],
                                  "node int, rest double")
    ties = {r["node"]: r["tie"] for r in parts.join(F.broadcast(goals), "node").where("middle > rest")
            .groupBy("node").agg(F.min("tie").alias("tie")).collect()}
    return [(r["node"], dims[r["dim"]], r["at"], ties.get(r["node"], TIES)) for r in found]


def shard_by_metadata(docs: DataFrame, dimensions: dict[str, Column], *, shards: int | None = None,
                      shard_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                      row_bytes: int = 16) -> DataFrame:
    """Assign every row to a shard by a k-d tree over metadata, with near equal bytes in all shards.

    All rows start in one node.  A node that stands for more than one shard is cut at the weighted median (for an
    odd number of shards, the matching quantile) of the dimension in which its rows spread widest; the weights are
    the rows' bytes.  Each level needs two small aggregations over a narrow table, whatever the number of rows.
    Where one value holds more than its share of the bytes, a hash of the row divides it further, so a value that
    a third of all rows have is spread over a third of the shards.

    ``dimensions`` maps names to columns made with :func:`category` or :func:`magnitude`.  Give the number of
    ``shards``, or ``shard_bytes`` as the size that the leaves should reach.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text, 0 for null, plus ``row_bytes``),
    ``text_crc32`` (0 for null), ``shard`` from 0 and ``slot``, the gapless place in the shard from 0.  Repeated
    rows each get a place of their own; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    dims = [f"dim{i}" for i in range(len(dimensions))]
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = scratch.table(docs.select(
        docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        *[c.alias(d) for d, c in zip(dims, dimensions.values())])
        .withColumn("tie", F.pmod(F.xxhash64("text_crc32", "id", "row"), F.lit(TIES)).cast("int")), "rows")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // shard_bytes))

    # a node is known by its first shard and its number of shards; leaves are nodes of one shard
    cuts, open_nodes = {}, {0: shards} if shards > 1 else {}
    while open_nodes:
        placed = rows.withColumn("node", _node(cuts, 0, shards))
        for first, *cut in _cuts(placed, dims, {n: (k // 2) / k for n, k in open_nodes.items()}):
            cuts[first, open_nodes[first]] = cut
        open_nodes = {f: k for first, n in open_nodes.items()
                      for f, k in ((first, n // 2), (first + n // 2, n - n // 2)) if k > 1}

    placed = rows.withColumn("shard", _node(cuts, 0, shards)).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(256)))
    # slots: numbered in 256 parts of a shard, each going on from the parts before it
    parts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part"))
                                            - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (placed.withColumn("own", own).join(F.broadcast(before), ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("own")).cast("long").alias("slot")))
