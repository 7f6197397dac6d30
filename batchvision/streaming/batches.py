"""Hand a split's streamed images to a callback one logical batch of ``batch_size`` images at a time.

Each non-empty micro-batch numbers its new images after those of earlier micro-batches (class, then path
within the micro-batch; when everything arrives at once this is exactly the order of the batch job) and stages
them, partitioned by logical batch.  Every logical batch that is then complete is handed to the callback, in
batch order; an image arriving later goes to a later batch, never back into a delivered one.  When the stream
has read all available input, the short remainder is handed over too.

Progress (the next free position and the number of batches handed over) is recorded after each step in a
folder named after the step, and every staged table is replaced when its micro-batch runs again, so a restart
resumes from the last recorded step and repeats no batch.  Empty micro-batches record nothing and call nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import sequence_within
from ..schema import DATASET_ROOT
from ..session import few_records
from .images import IMAGE_COLUMNS, accepted_stream
from .runner import StreamFolders, folders_for, run_to_end

RECORD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("next_seq", T.LongType()),
    T.StructField("delivered", T.LongType()),
])

Callback = Callable[[int, DataFrame], "Row | dict | None"]


def record_batch(batch_id: int, rows: DataFrame) -> Row:
    """The default callback: what was received (row count and the smallest and largest position)."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")).first()
    return Row(batch_id=batch_id, n=int(r["n"]), first_seq=r["first_seq"], last_seq=r["last_seq"])


class Batcher:
    """Stages micro-batches, numbers their rows after earlier ones and hands complete logical batches to a
    callback.  ``order`` orders the rows of one micro-batch; ``prepare`` (optional) turns a micro-batch into
    the rows to number; ``record_schema`` is the schema of what the callback returns."""

    def __init__(self, folders: StreamFolders, batch_size: int, callback: Callback,
                 order: list[str] | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None,
                 record_schema: T.StructType = RECORD_SCHEMA):
        self.root = folders.sink.rstrip("/")
        self.b = batch_size
        self.callback = callback
        self.order = order or ["label", "path"]
        self.prepare = prepare
        self.record_schema = record_schema

    def progress(self, spark: SparkSession, before_step: int) -> tuple[int, int, int]:
        """(last step, next free position, batches delivered) as recorded before ``before_step``."""
        try:
            prog = spark.read.parquet(f"{self.root}/progress")
        except AnalysisException:
            return -1, 0, 0
        last = prog.where(F.col("step") < before_step).orderBy(F.col("step").desc()).limit(1).collect()
        if not last:
            return -1, 0, 0
        return int(last[0]["step"]), int(last[0]["next_seq"]), int(last[0]["delivered"])

    def _deliver(self, spark: SparkSession, first: int, upto: int) -> None:
        """Hand over the batches from ``first`` on; each is recorded before the next, so a restart repeats none."""
        done = {r["batch"] for r in self._delivered(spark).where(F.col("batch") >= first).select("batch").collect()}
        staged = spark.read.parquet(f"{self.root}/staged")
        schema = T.StructType([*self.record_schema.fields, T.StructField("recorded", T.BooleanType())])
        for k in range(first, upto):
            if k in done:
                continue
            rec = self.callback(k, staged.where(F.col("batch_id") == F.lit(k)).drop("trigger"))
            rec = rec.asDict() if isinstance(rec, Row) else rec
            record = {"recorded": False} if rec is None else {**rec, "recorded": True}
            (few_records(spark, [record], schema).coalesce(1)
             .write.mode("overwrite").parquet(f"{self.root}/delivered/batch={k}"))

    def _delivered(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.parquet(f"{self.root}/delivered")
        except AnalysisException:
            return spark.createDataFrame([], T.StructType([*self.record_schema.fields,
                                                           T.StructField("recorded", T.BooleanType()),
                                                           T.StructField("batch", T.IntegerType())]))

    def _record(self, spark: SparkSession, step: int, next_seq: int, delivered: int) -> None:
        (few_records(spark, [{"next_seq": next_seq, "delivered": delivered}], PROGRESS_SCHEMA)
         .write.mode("overwrite").parquet(f"{self.root}/progress/step={step}"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.prepare is not None:
            batch = self.prepare(batch)
        # Keep the micro-batch for the emptiness check, the numbering and the staging write.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self._stage_and_deliver(batch, batch_id)
        finally:
            batch.unpersist()

    def _stage_and_deliver(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = 2 * batch_id
        _, next_seq, delivered = self.progress(spark, step)
        numbered = sequence_within(batch, [], self.order, seq_col="_pos")
        seq = F.col("_pos") + F.lit(next_seq)
        staged = (numbered.withColumn("seq", seq)
                  .withColumn("batch_id", F.floor(F.col("seq") / F.lit(self.b)).cast("bigint"))
                  .drop("_pos"))
        (staged.write.mode("overwrite").partitionBy("batch_id")
         .parquet(f"{self.root}/staged/trigger={batch_id}"))
        added = spark.read.parquet(f"{self.root}/staged/trigger={batch_id}").count()
        total = next_seq + added
        complete = total // self.b
        self._deliver(spark, delivered, complete)
        self._record(spark, step, total, max(delivered, complete))

    def records(self, spark: SparkSession) -> DataFrame:
        """Everything the callback returned, over all runs into this folder."""
        return self._delivered(spark).where("recorded").select(*self.record_schema.names)

    def flush(self, spark: SparkSession) -> None:
        """Hand over the short remainder once the stream has read everything available."""
        last_step, next_seq, delivered = self.progress(spark, 1 << 62)
        if last_step < 0 or next_seq <= delivered * self.b:
            return
        step = last_step + 1
        self._deliver(spark, delivered, delivered + 1)
        self._record(spark, step, (delivered + 1) * self.b, delivered + 1)


def stream_batches(spark: SparkSession, tables_dir: str, split: str = "train", batch_size: int = 128,
                   callback: Callback | None = None, out_dir: str | None = None, root: str = DATASET_ROOT,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a split's accepted images and call ``callback(batch_id, rows)`` once per logical batch.

    ``rows`` holds the batch's images (path, label, sample_id, height, width, pixels, seq, batch_id).  What the
    callback returns (a Row or dict with batch_id, n, first_seq, last_seq) is recorded; the recorded table is
    returned.  The default callback records what it received.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    folders = folders_for(spark, "stream_batches", out_dir)
    batcher = Batcher(folders, batch_size, callback or record_batch)
    images = accepted_stream(spark, tables_dir, split, root, max_files_per_trigger).select(*IMAGE_COLUMNS)
    writer = images.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(batcher.handle)
    run_to_end(writer)
    batcher.flush(spark)
    return batcher.records(spark)
