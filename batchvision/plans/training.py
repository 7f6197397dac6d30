"""Training-run reports over the stored ``train_log`` and ``runs`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..session import read_table, work_dir


def running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running unweighted mean of each metric over a run's kept ticks so far, never reset between epochs."""
    df = H.number_ticks(read_table(spark, tables_dir, "train_log"))
    return df.select("run_id", "batch_no", "batch_time", *[f"smooth_{m}" for m in H.METRICS])


def _placed(spark, tables_dir, with_means=False):
    numbered = H.number_ticks(read_table(spark, tables_dir, "train_log"), with_means=with_means)
    return H.place_in_epochs(numbered, read_table(spark, tables_dir, "runs"))


def assign_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept tick's epoch and position within the epoch."""
    return _placed(spark, tables_dir).select("run_id", "batch_no", "batch_time", "rows", "batch_in_epoch",
                                             "epoch")


def checkpoint_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches after which a run writes a checkpoint, with their tag."""
    df = H.with_tags(_placed(spark, tables_dir))
    return df.where(F.col("tag").isNotNull()).select("run_id", "batch_no", "batch_time", "tag")


def training_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full history table per run, written partitioned by run (a rerun replaces a run's rows)."""
    df = H.with_tags(_placed(spark, tables_dir, with_means=True))
    df = df.select("run_id", "model_name", "batch_no", "batch_time", "rows", "epoch", "batch_in_epoch",
                   *H.METRICS, "smooth_accuracy", "smooth_loss", "tag")
    target = out_dir or work_dir(spark, "training_history")
    write_history(df, target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def write_history(history: DataFrame, path: str) -> None:
    """Write a history table partitioned by run, replacing only the runs being written."""
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each run in ``runs`` got."""
    return H.progress(read_table(spark, tables_dir, "train_log"), read_table(spark, tables_dir, "runs"))
