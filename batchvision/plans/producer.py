"""The wire producer: one JSON line per batch of a split's images, repeated per epoch.

A line is ``{"0": {"feature0": v0, ..., "featureL-1": vL-1, "label": l}, "1": {...}, ...}`` with the batch's
rows keyed by their position in the batch and each image's flat RGB pixels as integers.  Row texts are built
with array functions on the JVM side; a batch's rows are gathered by one aggregation whose groups hold at most
``batch_size`` rows.  Every epoch sends the same batches (the order is not shuffled), full batches first and
the short remainder last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .images import accepted, accepted_keys, batched, ordered

WIRE_BATCH_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


def row_json(pixels: str = "pixels", label: str = "label") -> Column:
    """The JSON text of one batch row: every pixel as ``"featureI": v`` in order, then ``"label": l``."""
    fields = F.transform(F.col(pixels), lambda v, i: F.format_string('"feature%d":%d', i, v))
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit(',"label":'), F.col(label).cast("string"),
                    F.lit("}"))


def batch_lines(batched_rows: DataFrame) -> DataFrame:
    """One row per batch: batch_id, n and the line text, from rows with batch_id, row_in_batch and row text."""
    per = batched_rows.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("row_in_batch", "_row"))).alias("_rows"))
    entries = F.transform("_rows", lambda r: F.format_string('"%d":%s', r["row_in_batch"], r["_row"]))
    value = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    return per.select("batch_id", F.size("_rows").cast("int").alias("n"), value.alias("value"))


def produce_wire_batches(spark: SparkSession, tables_dir: str, split: str = "train", batch_size: int = 128,
                         epochs: int = 1, out_dir: str | None = None) -> DataFrame:
    """Write the wire lines of ``epochs`` passes over a split as text, ordered by epoch then batch.

    ``out_dir/lines`` receives the text lines in sending order (one file after another), ``out_dir/batches``
    the same lines with their epoch, batch_id and row count; the latter is returned.
    """
    if epochs <= 0:
        raise ValueError("epochs must be positive")
    target = (out_dir or work_dir(spark, "wire_batches")).rstrip("/")
    # only paths and labels are sorted; the pixels join their places
    places = batched(ordered(accepted_keys(spark, tables_dir, split).select("path", "label")), batch_size)
    images = accepted(spark, tables_dir, split).select("path", "label", row_json().alias("_row"))
    rows = images.join(places.drop("label"), "path")
    lines = batch_lines(rows.select("batch_id", "row_in_batch", "_row"))
    sent = (lines.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .select(F.col("epoch").cast("int"), "batch_id", "n", "value"))
    # One range sort feeds both writes: part files follow the ranges, so the text files hold the lines in
    # sending order.
    ordered_lines = sent.orderBy("epoch", "batch_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered_lines.write.mode("overwrite").parquet(f"{target}/batches")
        ordered_lines.select("value").write.mode("overwrite").text(f"{target}/lines")
    finally:
        ordered_lines.unpersist()
    return spark.read.schema(WIRE_BATCH_SCHEMA).parquet(f"{target}/batches")
