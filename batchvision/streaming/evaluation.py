"""Evaluation over a stream of scored rows (the ``predictions`` table read as new files arrive).

Scoring streams replay micro-batches after a restart, so the same scored row can arrive again much later with
its old ``scored_at``.  Each stream first drops exact copies against its deduplication state (a digest per
distinct row, kept without a watermark because a copy may arrive at any time), then either appends the rows to a
table or folds them into running confusion cells: counts and log-loss sums per run, checkpoint, split, true
class and predicted class.  The cells are all the state the metrics need; their number grows with the number
of checkpoints and classes, never with the number of rows, and every metric is computed from them exactly as
the batch reports do.

Where copies that come very late must not keep all digests in the state, ``stream_evaluate_watermark`` holds them there
only until the watermark passes the row, and compares later rows with the digests it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..schema import PREDICTIONS_SCHEMA
from ..session import read_table
from .runner import StreamFolders, append_parquet, folders_for, read_sink, row_key, run_to_end, table_stream

GROUP = ["run_id", "ckpt_tag", "split"]
CELL_KEYS = GROUP + ["model_name", "label", "prediction"]


def distinct_scored_rows(stream: DataFrame) -> DataFrame:
    """The stream without exact copies of rows seen before, in this trigger or any earlier one."""
    return (stream.withColumn("_row_key", row_key(stream))
            .dropDuplicates(["_row_key"])
            .drop("_row_key"))


def stream_dedupe_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct scored row to a Parquet table exactly once and return that table.

    With the same ``out_dir`` a rerun resumes from its checkpoint: rows already written are neither read again
    nor written again, and replayed copies arriving later are dropped by the kept deduplication state.
    """
    folders = folders_for(spark, "stream_dedupe_predictions", out_dir)
    stream = table_stream(spark, tables_dir, "predictions", max_files_per_trigger)
    run_to_end(append_parquet(distinct_scored_rows(stream), folders))
    return read_sink(spark, folders, PREDICTIONS_SCHEMA).select(*PREDICTIONS_SCHEMA.names)


def _overwrite_cells(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete output mode hands over every cell each trigger; replacing the table keeps it idempotent
        # when a trigger is replayed after a failure.
        batch.write.mode("overwrite").parquet(path)
    return write


def maintain_cells(spark: SparkSession, tables_dir: str, folders: StreamFolders,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cell stream to the end of the available input and return the current cells table.

    Columns: run_id, ckpt_tag, split, model_name, label, prediction, n, loss_sum, loss_n.
    """
    stream = table_stream(spark, tables_dir, "predictions", max_files_per_trigger)
    rows = distinct_scored_rows(stream).withColumn("_loss", M.loss_term())
    cells = rows.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("_loss").alias("loss_sum"),
                                         F.count("_loss").alias("loss_n"))
    writer = (cells.writeStream.outputMode("complete")
              .option("checkpointLocation", folders.checkpoint)
              .foreachBatch(_overwrite_cells(folders.sink)))
    run_to_end(writer)
    return spark.read.parquet(folders.sink)


def _group_cells(cells: DataFrame) -> DataFrame:
    """Cells per run, checkpoint and split (model names folded together)."""
    return (cells.groupBy(*GROUP, "label", "prediction")
            .agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"), F.sum("loss_n").alias("loss_n")))


def stream_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Accuracy, log loss and macro precision, recall and F1 per run, checkpoint and split, from the running
    cells of the prediction stream (each distinct row counted once however late a copy arrives)."""
    folders = folders_for(spark, "stream_evaluate", out_dir)
    return _report(maintain_cells(spark, tables_dir, folders, max_files_per_trigger))


def _report(cells: DataFrame) -> DataFrame:
    m = M.summary(M.group_metrics(_group_cells(cells), GROUP), GROUP)
    names = cells.groupBy("run_id").agg(F.min("model_name").alias("model_name"))
    m = m.join(names, "run_id", "left")
    return m.select(*GROUP, "model_name", "n", "accuracy", "loss", "precision", "recall", "f1")


def _settle(root: str):
    """Count each distinct row of a micro-batch once, given what Spark's state says of it and the digests written.

    A micro-batch has every row of its input, and again (``fresh``) those that the state has not seen and the
    watermark has not passed.  The others are copies, or late; only a lookup in the written digests can tell.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"trigger={batch_id}"
        batch = batch.persist()
        try:
            fresh = batch.where("fresh")
            rest = batch.where("not fresh").dropDuplicates(["_row_key"]).join(fresh, "_row_key", "left_anti").persist()
            first, last = rest.agg(F.min("scored_at"), F.max("scored_at")).first()
            late = rest
            if first is not None and batch_id:
                # digests are written by time, so the bounds skip most files
                seen = spark.read.schema("_row_key string, scored_at timestamp, trigger long").parquet(f"{root}/seen")
                seen = seen.where(F.col("scored_at").between(first, last) & (F.col("trigger") < batch_id))
                late = rest.join(seen, ["_row_key", "scored_at"], "left_anti")
            new = fresh.unionByName(late).persist()
            (new.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("_loss").alias("loss_sum"),
                                         F.count("_loss").alias("loss_n"))
             .write.mode("overwrite").parquet(f"{root}/cells/{part}"))
            (new.select("_row_key", "scored_at").repartitionByRange("scored_at")
             .write.mode("overwrite").parquet(f"{root}/seen/{part}"))
        finally:
            spark.catalog.clearCache()
    return handle


def stream_evaluate_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              delay: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """The metrics of :func:`stream_evaluate` with a bounded state.

    Spark's state recognises copies of a row until the watermark, ``delay`` behind the newest ``scored_at``, passes it.
    Rows that arrive later still count once: they are looked up among the digests of all rows written.  So the delay
    only decides how many rows need a lookup, never what counts.
    """
    folders = folders_for(spark, "stream_evaluate_watermark", out_dir)
    stream = table_stream(spark, tables_dir, "predictions", max_files_per_trigger)
    rows = stream.select(*CELL_KEYS, "scored_at", M.loss_term().alias("_loss"), row_key(stream).alias("_row_key"))
    fresh = rows.withWatermark("scored_at", delay).dropDuplicates(["_row_key", "scored_at"])
    both = fresh.withColumn("fresh", F.lit(True)).unionByName(rows.withColumn("fresh", F.lit(False)))
    run_to_end(both.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(_settle(folders.sink)))
    return _report(spark.read.parquet(f"{folders.sink}/cells"))


def stream_confusion_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Every class-by-class cell, zeros included, per run, checkpoint and split, from the running cells."""
    folders = folders_for(spark, "stream_confusion_matrix", out_dir)
    cells = maintain_cells(spark, tables_dir, folders, max_files_per_trigger)
    classes = read_table(spark, tables_dir, "class_list")
    return M.confusion_grid(_group_cells(cells), GROUP, classes)
