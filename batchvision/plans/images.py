"""Jobs over the labelled image folder listing (``image_files``) and its class list.

The listing holds one row per file under a dataset root laid out as ``<root>/<split>/<class>/<name>.png``.
Every job here reads the listing, applies the same acceptance rules and decodes only the accepted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.features import file_features
from ..operators.sequence import sequence_within
from ..schema import DATASET_ROOT, SPLITS
from ..session import local_path, read_table, work_dir
from ..sources import image_folder as IF
from ..sources.image_export import read_files, write_png_files


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "class_list")


def ingest_image_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        root: str = DATASET_ROOT) -> DataFrame:
    """Write the accepted samples (partitioned by split) and the quarantined rejects, and return the samples.

    A rerun into the same ``out_dir`` replaces both tables.
    """
    listing, classes = _inputs(spark, tables_dir)
    target = out_dir or work_dir(spark, "ingest")
    paths = IF.ingest_image_folder(listing, classes, root, target)
    return IF.read_samples(spark, paths["samples"])


def invalid_file_report(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Every rejected file with the first rule it breaks."""
    listing, classes = _inputs(spark, tables_dir)
    return IF.rejected_files(listing, classes, root)


def accepted(spark: SparkSession, tables_dir: str, split: str | None = None,
             root: str = DATASET_ROOT) -> DataFrame:
    """Decoded accepted images, optionally of one split (checked to be a dataset split)."""
    if split is not None:
        IF.check_split(split)
    listing, classes = _inputs(spark, tables_dir)
    return IF.accepted_images(listing, classes, root, split)


def accepted_features(spark: SparkSession, tables_dir: str, head: str, split: str | None = None,
                      column: str = "features", root: str = DATASET_ROOT) -> DataFrame:
    """path, split, class_name, label, sample_id and features of the accepted images, optionally of one split."""
    if split is not None:
        IF.check_split(split)
    listing, classes = _inputs(spark, tables_dir)
    return file_features(IF.named_files(listing, classes, root, split), head, column)


def accepted_keys(spark: SparkSession, tables_dir: str, split: str, root: str = DATASET_ROOT) -> DataFrame:
    """path, split, class_name, label and sample_id of one split's accepted images, decoded once.

    The rows are kept on shared storage: sorting them reads them twice, and their files are far larger.
    """
    IF.check_split(split)
    listing, classes = _inputs(spark, tables_dir)
    keys = IF.accepted_paths(listing, classes, root, split)
    path = work_dir(spark, "accepted")
    keys.write.parquet(path)
    return spark.read.schema(keys.schema).parquet(path)


def class_balance_by_split(spark: SparkSession, tables_dir: str, root: str = DATASET_ROOT) -> DataFrame:
    """Accepted images per split and class, zero cells included, with the class's share of its split."""
    listing, classes = _inputs(spark, tables_dir)
    counts = (IF.accepted_paths(listing, classes, root)
              .groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")))
    splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    grid = splits.crossJoin(F.broadcast(classes.select(F.col("label").cast("int"), "class_name")))
    df = grid.join(counts, ["split", "label"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(_split_window())
    share = F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0))
    return df.select("split", "label", "class_name", "n", share.alias("share"))


def _split_window():
    return Window.partitionBy("split")


def select_split(spark: SparkSession, tables_dir: str, split: str = "valid", root: str = DATASET_ROOT) -> DataFrame:
    """The accepted images of one split; a name other than train, valid or test raises ``ValueError``."""
    df = accepted(spark, tables_dir, split, root)
    return df.select("path", "class_name", "label", "sample_id", "height", "width", "pixels")


def ordered(images: DataFrame) -> DataFrame:
    """Add ``seq``: 0-based position by label, then path in byte order, numbered across many tasks."""
    return sequence_within(images, [], ["label", "path"], seq_col="seq")


def order_samples(spark: SparkSession, tables_dir: str, split: str = "train", root: str = DATASET_ROOT) -> DataFrame:
    """One split's images in the order the producer sends them."""
    images = accepted_keys(spark, tables_dir, split, root).select("path", "label")
    return ordered(images).select("path", "label", "seq")


def batched(images_with_seq: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_id`` = seq div b and ``row_in_batch`` = seq mod b."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    seq = F.col("seq")
    return (images_with_seq.withColumn("batch_id", F.floor(seq / F.lit(batch_size)).cast("bigint"))
            .withColumn("row_in_batch", F.pmod(seq, F.lit(batch_size)).cast("int")))


def assign_batches(spark: SparkSession, tables_dir: str, split: str = "train", batch_size: int = 128,
                   root: str = DATASET_ROOT) -> DataFrame:
    """One split's ordered images cut into consecutive batches of ``batch_size``."""
    images = accepted_keys(spark, tables_dir, split, root).select("path", "label")
    return batched(ordered(images), batch_size).select("path", "seq", "batch_id", "row_in_batch")


def export_images(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                  root: str = DATASET_ROOT) -> DataFrame:
    """Write every accepted image as an RGB PNG under ``out_root`` and return the re-scanned files.

    Without ``out_root`` they go to a new folder.  The folder of the source images is refused.
    """
    if out_root and local_path(out_root).rstrip("/") == local_path(root).rstrip("/"):
        raise ValueError(f"{out_root} holds the source images")
    listing, classes = _inputs(spark, tables_dir)
    images = IF.accepted_images(listing, classes, root)
    target = out_root or work_dir(spark, "export")
    rel = F.concat_ws("/", "split", "class_name", F.element_at(F.split("path", "/"), -1))
    written = write_png_files(images.select(rel.alias("rel_path"), "height", "width", "pixels"), target)
    # the list of written files is kept, so that reading back cannot miss a name that folder scans hide
    listed = f"{work_dir(spark, 'export-list')}"
    written.write.parquet(listed)
    files = read_files(spark.read.schema(written.schema).parquet(listed), target)
    return IF.decode_images(files).select("rel_path", "height", "width", "pixels")
