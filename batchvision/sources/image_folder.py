"""Scan a labelled image folder listing ``<root>/<split>/<class>/<name>.png`` into decoded samples.

The listing has the ``binaryFile`` layout (path, modification_time, length, content), so it may come from
``spark.read.format("binaryFile")`` on the folder itself or from a stored listing table.  Path checks run as
JVM expressions; only the surviving files are decoded, in Arrow batches on the executors.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import SPLITS
from . import png
from .arrow_util import few_rows, list_array

# Reasons a listed file is rejected, in the order the rules are checked.
REJECT_REASONS = ("not_png", "bad_location", "unknown_class", "empty", "undecodable")

DECODED_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
]


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` with its bytes, in the listing layout."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def classify_paths(listing: DataFrame, classes: DataFrame, root: str) -> DataFrame:
    """Add split, class_name, label, sample_id and the first path-based reject reason (null if none)."""
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    parts = F.split(rel, "/")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    df = (listing
          .withColumn("_parts", parts)
          .withColumn("_name", name)
          .withColumn("_loc_ok", F.col("_parts").isNotNull() & (F.size("_parts") == 3)
                      & F.col("_parts")[0].isin(*SPLITS))
          .withColumn("split", F.when(F.col("_loc_ok"), F.col("_parts")[0]))
          .withColumn("class_name", F.when(F.col("_loc_ok"), F.col("_parts")[1])))
    cls = classes.select(F.col("class_name").alias("_cls"), F.col("label").cast("int").alias("label"))
    df = df.join(cls, df["class_name"] == cls["_cls"], "left")
    stem = F.regexp_replace(F.col("_name"), r"\.png$", "")
    sample_id = F.when(F.col("_name").endswith(".png") & stem.rlike(r"^[0-9]+$"),
                       F.expr("try_cast(regexp_replace(_name, '\\\\.png$', '') AS BIGINT)"))
    reason = (F.when(~F.col("_name").endswith(".png"), F.lit("not_png"))
              .when(~F.col("_loc_ok"), F.lit("bad_location"))
              .when(F.col("label").isNull(), F.lit("unknown_class"))
              .when(F.col("length") == 0, F.lit("empty")))
    return (df.withColumn("sample_id", sample_id)
            .withColumn("reason", reason)
            .withColumn("split", F.when(F.col("reason").isNull(), F.col("split")))
            .drop("_parts", "_name", "_loc_ok", "_cls"))


def _decoded_schema(df: DataFrame) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name != "content"]
    return T.StructType(fields + DECODED_FIELDS)


def decode_batches(batches):
    """The Arrow step of ``decode_images``, a few images at a time."""
    for part in few_rows(batches):
        decoded = png.decode_many(part.column(part.schema.get_field_index("content")).to_pylist())
        heights = pa.array([None if d is None else d[0] for d in decoded], pa.int32())
        widths = pa.array([None if d is None else d[1] for d in decoded], pa.int32())
        pixels = list_array([None if d is None else d[2] for d in decoded], pa.int32())
        names = [n for n in part.schema.names if n != "content"]
        arrays = [part.column(part.schema.get_field_index(n)) for n in names]
        yield pa.RecordBatch.from_arrays(arrays + [heights, widths, pixels], names=names + ["height", "width", "pixels"])


def decode_images(df: DataFrame) -> DataFrame:
    """Decode the ``content`` column of PNG files to RGB ``height``, ``width`` and ``pixels``.

    Grey gives R = G = B, alpha is dropped without blending and palette indices become their colours.
    Files that do not decode completely get null pixels.  ``content`` is dropped from the output.
    """
    return df.mapInArrow(decode_batches, _decoded_schema(df))


def _decodable(batches):
    for part in few_rows(batches):
        decoded = png.decode_many(part.column("content").to_pylist())
        good = part.filter(pa.array([d is not None for d in decoded]))
        yield good.select([n for n in good.schema.names if n != "content"])


def decodable(df: DataFrame) -> DataFrame:
    """The rows whose ``content`` decodes, without it."""
    return df.mapInArrow(_decodable, df.drop("content").schema)


def named_files(listing: DataFrame, classes: DataFrame, root: str, split: str | None = None) -> DataFrame:
    """path, split, class_name, label, sample_id and content of the files that pass the path rules."""
    df = classify_paths(listing.select("path", "length", "content"), classes, root).where("reason is null")
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("path", "split", "class_name", "label", "sample_id", "content")


def accepted_paths(listing: DataFrame, classes: DataFrame, root: str, split: str | None = None) -> DataFrame:
    """path, split, class_name, label and sample_id of the accepted files; their pixels stay in the workers."""
    return decodable(named_files(listing, classes, root, split))


def scan_image_folder(listing: DataFrame, classes: DataFrame, root: str) -> DataFrame:
    """Every listed file with its decoded image and the first reason it is rejected (null when accepted).

    Columns: path, length, split, class_name, label, sample_id, height, width, pixels, reason.
    Only files that pass the path rules are decoded; the bytes of the others never reach Python.
    """
    df = classify_paths(listing.select("path", "length", "content"), classes, root)
    df = df.withColumn("content", F.when(F.col("reason").isNull(), F.col("content")))
    df = decode_images(df.select("path", "length", "split", "class_name", "label", "sample_id", "reason",
                                 "content"))
    reason = F.coalesce(F.col("reason"), F.when(F.col("pixels").isNull(), F.lit("undecodable")))
    return (df.withColumn("reason", reason)
            .withColumn("split", F.when(F.col("reason").isNull(), F.col("split"))))


def accepted_images(listing: DataFrame, classes: DataFrame, root: str, split: str | None = None) -> DataFrame:
    """Decoded samples of the accepted files, optionally of one split.

    Columns: path, split, class_name, label, sample_id, height, width, pixels.
    """
    return decode_images(named_files(listing, classes, root, split)).where(F.col("pixels").isNotNull())


def rejected_files(listing: DataFrame, classes: DataFrame, root: str) -> DataFrame:
    """One row per rejected file: path, length, reason."""
    return (scan_image_folder(listing, classes, root)
            .where(F.col("reason").isNotNull())
            .select("path", "length", "reason"))


def ingest_image_folder(listing: DataFrame, classes: DataFrame, root: str, out_dir: str) -> dict:
    """Write accepted samples to ``out_dir/samples`` partitioned by split and rejects to ``out_dir/quarantine``.

    Both tables are overwritten, so a rerun replaces the output.  Returns the two table paths.
    """
    scanned = scan_image_folder(listing, classes, root).persist()
    try:
        samples = f"{out_dir.rstrip('/')}/samples"
        quarantine = f"{out_dir.rstrip('/')}/quarantine"
        (scanned.where(F.col("reason").isNull())
         .select("path", "class_name", "label", "sample_id", "height", "width", "pixels", "split")
         .write.mode("overwrite").partitionBy("split").parquet(samples))
        (scanned.where(F.col("reason").isNotNull()).select("path", "length", "reason")
         .write.mode("overwrite").parquet(quarantine))
    finally:
        scanned.unpersist()
    return {"samples": samples, "quarantine": quarantine}


def read_samples(spark: SparkSession, samples_path: str, split: str | None = None) -> DataFrame:
    """Read a written samples table; a split filter prunes the other split folders."""
    df = spark.read.parquet(samples_path)
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    return df.select("path", "split", "class_name", "label", "sample_id", "height", "width", "pixels")


def check_split(split: str) -> str:
    """Return ``split`` when it is exactly one of the dataset splits, else raise ``ValueError``."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {', '.join(SPLITS)}; got {split!r}")
    return split
