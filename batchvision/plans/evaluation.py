"""Evaluation reports over the stored ``predictions`` table (scored held-out rows of model checkpoints).

Replayed writes leave exact duplicate rows in the table; every report counts each distinct row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..session import read_table

GROUP = ["run_id", "ckpt_tag", "split"]
BATCH = ["run_id", "ckpt_tag", "batch_id"]


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def dedupe_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scored row exactly once, all columns unchanged."""
    return M.distinct_rows(_predictions(spark, tables_dir))


def _cells(spark, tables_dir, group):
    return M.confusion_cells(dedupe_predictions(spark, tables_dir), group)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per run, checkpoint and split (rows with a null side left out)."""
    m = M.group_metrics(_cells(spark, tables_dir, GROUP), GROUP)
    return m.select(*GROUP, "n", "correct", "accuracy")


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clipped cross-entropy of the true class per run, checkpoint and split."""
    m = M.group_metrics(_cells(spark, tables_dir, GROUP), GROUP)
    return m.select(*GROUP, F.col("loss_n").alias("n"), "loss")


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and support-weighted precision per run, checkpoint and split."""
    m = M.group_metrics(_cells(spark, tables_dir, GROUP), GROUP)
    return m.select(*GROUP, "precision_macro", "precision_weighted")


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and support-weighted recall per run, checkpoint and split."""
    m = M.group_metrics(_cells(spark, tables_dir, GROUP), GROUP)
    return m.select(*GROUP, "recall_macro", "recall_weighted")


def f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and support-weighted F1 per run, checkpoint and split."""
    m = M.group_metrics(_cells(spark, tables_dir, GROUP), GROUP)
    return m.select(*GROUP, "f1_macro", "f1_weighted")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All class-by-class cells, zeros included, per run, checkpoint and split."""
    classes = read_table(spark, tables_dir, "class_list")
    cells = _cells(spark, tables_dir, GROUP)
    return M.confusion_grid(cells, GROUP, classes)


def _model_names(preds: DataFrame) -> DataFrame:
    """One model name per run (the smallest, should a run carry more than one)."""
    return preds.groupBy("run_id").agg(F.min("model_name").alias("model_name"))


def evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reported metrics per run, checkpoint and split, pooled over all distinct rows."""
    rows = dedupe_predictions(spark, tables_dir)
    m = M.summary(M.group_metrics(M.confusion_cells(rows, GROUP), GROUP), GROUP)
    m = m.join(_model_names(rows), "run_id", "left")
    return m.select(*GROUP, "model_name", "n", "accuracy", "loss", "precision", "recall", "f1")


def per_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class support, predictions, true positives, precision, recall and F1 for every class."""
    classes = read_table(spark, tables_dir, "class_list")
    return M.per_class(_cells(spark, tables_dir, GROUP), GROUP, classes)


def per_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five metrics of every logical scoring batch of every run and checkpoint."""
    m = M.summary(M.group_metrics(_cells(spark, tables_dir, BATCH), BATCH), BATCH)
    return m.select(*BATCH, "n", "accuracy", "loss", "precision", "recall", "f1")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows in each logical scoring batch, failed and unlabelled rows included."""
    return M.batch_counts(_predictions(spark, tables_dir), BATCH)
