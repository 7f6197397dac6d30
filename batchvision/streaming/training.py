"""Running training metrics over the training log read as a stream.

Ticks can arrive out of ``batch_time`` order and replayed ticks arrive again as exact copies.  A late tick moves the
batch number and running means of every later tick of its run.  So the stream keeps partial sums per run and hour:
each trigger adds those of its new ticks, and a late tick changes one hour's sums.  The place of a tick is the sum of
all earlier hours of its run plus its place within its own hour, which has few ticks.  Nothing orders whole runs,
and the result does not depend on trigger sizes or the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.sequence import running_mean
from .runner import folders_for, row_key, run_to_end, table_stream

HOUR = ["run_id", "hour"]
SUMS = ["ticks", *[f"{kind}_{m}" for m in H.METRICS for kind in ("sum", "cnt", "nan")]]


def distinct_ticks(stream: DataFrame) -> DataFrame:
    """The log stream without exact copies of ticks seen in this or any earlier trigger."""
    return stream.withColumn("_tick_key", row_key(stream)).dropDuplicates(["_tick_key"]).drop("_tick_key")


def _partial_sums(frame: WindowSpec | None = None) -> dict:
    """For each of ``SUMS`` its aggregate over a group of ticks, or over the ``frame`` of each tick: nulls are left
    out, and NaN is only counted."""
    def over(total: Column) -> Column:
        return total if frame is None else total.over(frame)

    sums = {"ticks": over(F.count(F.lit(1)))}
    for m in H.METRICS:
        value = F.col(m)
        sums |= {f"sum_{m}": F.coalesce(over(F.sum(F.when(~F.isnan(value), value))), F.lit(0.0)),
                 f"cnt_{m}": over(F.count(value)), f"nan_{m}": over(F.count(F.when(F.isnan(value), 1)))}
    return sums


def _add(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.where("rows > 0").withColumn("hour", F.date_trunc("hour", "batch_time")).persist()
        try:
            ticks.write.mode("overwrite").parquet(f"{root}/ticks/trigger={batch_id}")
            (ticks.groupBy(*HOUR).agg(*[c.alias(name) for name, c in _partial_sums().items()])
             .write.mode("overwrite").parquet(f"{root}/sums/trigger={batch_id}"))
        finally:
            ticks.unpersist()
    return handle


def stream_running_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per run and kept tick: batch number and the running mean of each logged metric so far."""
    folders = folders_for(spark, "stream_running_metrics", out_dir)
    stream = distinct_ticks(table_stream(spark, tables_dir, "train_log", max_files_per_trigger))
    run_to_end(stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(_add(folders.sink)))
    ticks, sums = (spark.read.parquet(f"{folders.sink}/{name}") for name in ("ticks", "sums"))

    earlier = Window.partitionBy("run_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        *HOUR, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in SUMS])
    so_far = (Window.partitionBy(*HOUR).orderBy(*[F.col(c).asc_nulls_first() for c in H.ORDER])
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = ticks.select(*HOUR, "batch_time", *[c.alias(name) for name, c in _partial_sums(so_far).items()])
    total = placed.join(before, HOUR).select(
        "run_id", "batch_time", *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in SUMS])
    return total.select("run_id", F.col("ticks").alias("batch_no"), "batch_time",
                        *[running_mean("", m).alias(f"smooth_{m}") for m in H.METRICS])
