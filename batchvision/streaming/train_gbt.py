"""Boosted trees trained batch by batch on the cached features read as a stream.

Only the newest write of a sample counts, and any later file may hold it.  So the stream first takes in everything
that the feature cache has, and the run's batches are cut from the newest usable features of all labelled images,
ordered by cache batch and sample.  Every batch gets trees of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import boosted_trees as BT
from ..plans.features import BATCH_SIZE, HEAD
from ..plans.images import accepted_keys
from ..schema import FEATURE_CACHE_SCHEMA
from ..sources import feature_cache as FC
from .checkpoints import Checkpoints
from .runner import append_parquet, folders_for, read_sink, run_to_end, table_stream
from .training_run import resume_run, start_run


def stream_train_gbt(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     feature_head: str = HEAD, split: str = "train", batch_size: int = 128,
                     rounds: int = BT.ROUNDS, cache_batch_size: int = BATCH_SIZE,
                     max_files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Train boosted trees on each batch of the streamed feature cache for one epoch; return the per-batch history.

    ``batch_size`` is the training batch; ``cache_batch_size`` selects the cache slice written with that batch size.
    Checkpoints are due at the end of the epoch and every N div ``batch_size`` batches, where N counts the usable rows.
    With the same ``out_dir``, a stopped run goes on from its newest complete checkpoint.
    """
    folders = folders_for(spark, "stream_train_gbt", out_dir)
    if not Checkpoints(spark, folders.sink).complete():
        arrivals = folders.within("arrivals")
        stream = table_stream(spark, tables_dir, "feature_cache", max_files_per_trigger)
        run_to_end(append_parquet(FC.cache_slice(stream, feature_head, split, cache_batch_size), arrivals))
        newest = FC.newest_writes(read_sink(spark, arrivals, FEATURE_CACHE_SCHEMA))
        images = accepted_keys(spark, tables_dir, split).where("sample_id is not null").select(
            "sample_id", "path", "label")
        rows = FC.split_usable(images, newest)[0].select("batch_id", "sample_id", "path", "label", "features").persist()
        try:
            start_run(spark, folders.sink, rows, {
                "learner": "gbt", "rounds": rounds, "batch_size": batch_size, "epochs": 1, "interval": 1,
                "interval_batch": rows.agg(F.floor(F.count("*") / batch_size)).first()[0],
                "order": ["batch_id", "sample_id", "path"]})
        finally:
            rows.unpersist()
    return resume_run(spark, folders.sink, stop_after)
