"""Jobs that compare: runs with each other, images with what checkpoints made of them, sent with stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..schema import DATASET_ROOT
from ..session import read_table, work_dir
from ..sources import wire as W
from ..sources.image_folder import accepted_paths
from . import evaluation, training
from .images import accepted, accepted_keys


def image_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each held-out image, how often checkpoints got it wrong and what they mostly took it for.

    The image's own label is the truth.  Images that were never scored have 0 rows and no error rate above 0.
    """
    images = accepted_keys(spark, tables_dir, "valid").union(accepted_keys(spark, tables_dir, "test"))
    scored = M.distinct_rows(read_table(spark, tables_dir, "predictions")).where(
        "prediction is not null and split in ('valid', 'test')")
    guesses = scored.groupBy("split", "sample_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    wrong = F.col("prediction") != F.col("label")
    per_image = (images.join(guesses, ["split", "sample_id"], "left").groupBy("path", "split", "label").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("scored"),
        F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)).alias("wrong"),
        F.max(F.when(wrong, F.struct("n", (-F.col("prediction")).alias("rank")))).alias("top")))
    rate = F.when(F.col("scored") > 0, F.col("wrong") / F.col("scored")).otherwise(0.0)
    return per_image.select("path", "split", "label", "scored", "wrong", rate.alias("error_rate"),
                            (-F.col("top")["rank"]).cast("int").alias("top_wrong"))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs side by side: settings, progress, last training accuracy, and the checkpoint that is best on valid."""
    runs = read_table(spark, tables_dir, "runs").select("run_id", "model_name", "batch_size", "learning_rate",
                                                        "feature_head")
    progress = training.run_progress(spark, tables_dir).select("run_id", "batches", "epochs_done")
    last = (training.running_metrics(spark, tables_dir).groupBy("run_id")
            .agg(F.max_by("smooth_accuracy", "batch_no").alias("train_accuracy")))
    scores = evaluation.evaluation_summary(spark, tables_dir).where("n > 0")
    best = Window.partitionBy("run_id").orderBy(F.desc("accuracy"), "ckpt_tag")
    valid = (scores.where("split = 'valid'").withColumn("place", F.row_number().over(best)).where("place = 1")
             .select("run_id", F.col("ckpt_tag").alias("best_tag"), F.col("accuracy").alias("valid_accuracy"),
                     F.col("f1").alias("valid_f1")))
    test = scores.where("split = 'test'").select("run_id", F.col("ckpt_tag").alias("best_tag"),
                                                 F.col("accuracy").alias("test_accuracy"), F.col("f1").alias("test_f1"))
    return (runs.join(progress, "run_id", "left").join(last, "run_id", "left").join(valid, "run_id", "left")
            .join(test, ["run_id", "best_tag"], "left")
            .select(*runs.columns, F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce("epochs_done", F.lit(0)).cast("bigint").alias("epochs_done"), "train_accuracy",
                    "best_tag", "valid_accuracy", "valid_f1", "test_accuracy", "test_f1"))


def evaluation_coverage(spark: SparkSession, tables_dir: str, todo_dir: str | None = None) -> DataFrame:
    """How much of its split each checkpoint scored; metrics over part of a split mislead.

    Images count once per ``sample_id`` and split: scored (with a prediction), failed (only rows without one) or
    missing.  The failed and missing images of each checkpoint are written to ``todo_dir``, a new folder, so that they
    can be scored.  Only checkpoints that lack something are paired with the images of their split.
    """
    listing, classes = (read_table(spark, tables_dir, t) for t in ("image_files", "class_list"))
    stored = work_dir(spark, "coverage")
    (accepted_paths(listing, classes, DATASET_ROOT).where("sample_id is not null").select("split", "sample_id")
     .distinct().write.parquet(f"{stored}/images"))
    images = spark.read.parquet(f"{stored}/images")
    rows = M.distinct_rows(read_table(spark, tables_dir, "predictions"))
    (rows.groupBy(*evaluation.GROUP, "sample_id")
     .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("prediction").isNotNull()).alias("ok"))
     .join(images.withColumn("known", F.lit(True)), ["split", "sample_id"], "left").write.parquet(f"{stored}/scored"))
    scored = spark.read.parquet(f"{stored}/scored")

    known = F.col("known").isNotNull()
    counts = scored.groupBy(*evaluation.GROUP).agg(
        F.count_if(known & F.col("ok")).alias("scored"), F.count_if(known & ~F.col("ok")).alias("failed"),
        F.count_if(known & (F.col("n") > 1)).alias("repeated"), F.count_if(~known).alias("unknown"))
    sizes = images.groupBy("split").agg(F.count(F.lit(1)).alias("images"))
    size = F.coalesce("images", F.lit(0)).cast("bigint")
    coverage = counts.join(sizes, "split", "left").select(
        *evaluation.GROUP, size.alias("images"), "scored", "failed",
        (size - F.col("scored") - F.col("failed")).alias("missing"), "repeated", "unknown")

    incomplete = coverage.where("failed + missing > 0").groupBy("split").agg(
        F.collect_list(F.struct("run_id", "ckpt_tag")).alias("checkpoints"))
    wanted = images.join(incomplete, "split").select("split", "sample_id", F.explode("checkpoints").alias("c"))
    (wanted.select("c.run_id", "c.ckpt_tag", "split", "sample_id")
     .join(scored.select(*evaluation.GROUP, "sample_id", "ok"), [*evaluation.GROUP, "sample_id"], "left")
     .where("ok is null or not ok")
     .select(*evaluation.GROUP, "sample_id", F.when(F.col("ok").isNull(), "missing").otherwise("failed").alias("reason"))
     .write.parquet(todo_dir or work_dir(spark, "still-to-score")))
    return coverage


def wire_delivery_check(spark: SparkSession, tables_dir: str, unmatched_dir: str | None = None) -> DataFrame:
    """For each training image, how often the producer delivered it (same label and pixels) and when first.

    Images and rows are matched by digests of label and pixels.  Received rows that match no image are written to
    ``unmatched_dir``, once per time they were received.
    """
    digest = F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.array_join("pixels", ",")), 256).alias("image")
    images = accepted(spark, tables_dir, "train").select("path", "label", digest)
    rows = W.decode_lines(read_table(spark, tables_dir, "wire_lines"))
    stored = work_dir(spark, "wire-rows")
    rows.select("received_at", "sender", "row_in_batch", "label", digest).write.parquet(stored)
    rows = spark.read.parquet(stored)
    rows.join(images, "image", "left_anti").write.mode("overwrite").parquet(
        unmatched_dir or work_dir(spark, "wire-unmatched"))
    received = rows.groupBy("image").agg(F.count(F.lit(1)).alias("deliveries"),
                                         F.min("received_at").alias("first_received_at"))
    return images.join(received, "image", "left").select(
        "path", "label", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"), "first_received_at")
