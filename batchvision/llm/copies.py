"""Exact copies of texts, found by splitting the documents by successive bytes over the whole cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch

FIRST_BYTES = 64  # of the first digit; most texts differ from all others within it
WIDER = 16  # times as many bytes in each further digit


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents with equal texts; the one with the largest id stays.

    This is a radix partitioning from the first byte on.  All documents start in one group.  Each pass splits every
    group by the next digit of its texts, a run of successive bytes.  A document that is alone in its new group is
    unique; a group whose texts end within the digit holds copies of one text; only the rest goes into the next
    pass, without the bytes it has used.  Bytes are compared as they are, so there are no false copies.  Digits get
    wider, so a text of n bytes takes about log(n) passes.

    A group is counted before its rows are shuffled, and Spark can split the join that deals out new groups, so one
    text may be as frequent as it likes.

    Returns one row per input row: the id, ``keep_id`` (the largest id with this text), ``group_size``, ``kept`` and
    the input's columns named in ``carry``; other columns are ignored.  A null text equals an empty one.  Rows without
    an id only stay if no row with their text has one.  Repeated rows count in ``group_size`` and share ``kept``.  An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "copies")
    texts = docs.select(docs[id_col].alias("id"), F.lit(0).cast("long").alias("group"),
                        F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("rest"),
                        F.struct(F.lit(0), *[docs[c] for c in carry]).alias("carried"))
    passes, width = [], FIRST_BYTES
    while True:
        step = len(passes)
        texts = texts.withColumns({"digit": F.substring("rest", 1, width),
                                   "rest": F.expr(f"substring(rest, {width + 1})")})
        shared = (texts.groupBy("group", "digit").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
                  .where("size > 1").withColumn("next", F.monotonically_increasing_id()))
        shared = scratch.table(shared, f"groups-{step}")  # written, so that each group keeps its new number
        alone = F.col("next").isNull()
        ended = alone | (F.octet_length("digit") < width)
        # the groups grow with the documents, so they are never broadcast
        split = texts.join(shared.hint("merge"), ["group", "digit"], "left").select(
            "id", F.col("next").alias("group"), F.when(~ended, F.col("rest")).alias("rest"), "carried",
            F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"))
        split = scratch.table(split, f"pass-{step}")
        passes.append(split.where("rest is null").drop("group", "rest"))
        texts = split.where("rest is not null").drop("keep_id", "group_size")
        if texts.isEmpty():
            break
        width *= WIDER
    return reduce(DataFrame.union, passes).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("carried")[c].alias(c) for c in carry])
