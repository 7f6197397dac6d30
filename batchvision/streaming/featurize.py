"""Featurize a split's images into the feature cache as their files arrive, computing only what the cache lacks.

The image listing is read as a stream.  Each micro-batch takes the paths that no earlier one recorded.  An image
with a usable cached entry keeps those features; only the others are featurized.  Results are recorded in a folder
named after the micro-batch id and replaced when that micro-batch runs again, so neither a replay nor a restart
featurizes an image twice.  Batches are numbered over all recorded images in the end, because late files shift them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import features as FX
from ..plans.features import BATCH_SIZE, HEAD, SPLIT, read_feature_cache, write_cache
from ..plans.images import batched, ordered
from ..schema import DATASET_ROOT
from ..session import read_table
from ..sources import feature_cache as FC
from ..sources import image_folder as IF
from .runner import folders_for, run_to_end, table_stream

ROWS = "path string, label int, sample_id bigint, features array<float>, computed boolean"


def _recorded(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{ROWS}, trigger int")


def stream_featurize(spark: SparkSession, tables_dir: str, out_dir: str | None = None, feature_head: str = HEAD,
                     split: str = SPLIT, batch_size: int = BATCH_SIZE, root: str = DATASET_ROOT,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available files and return the split's cache: one row per accepted image.

    Columns: path, sample_id, batch_id, features and ``computed`` (whether this job made the features).  The cache is
    written under ``out_dir/cache`` by head, split and batch size; other parts of that cache stay as they are.
    """
    IF.check_split(split)
    folders = folders_for(spark, "stream_featurize", out_dir)
    base = folders.sink.rstrip("/")
    classes = read_table(spark, tables_dir, "class_list")
    newest = read_feature_cache(spark, tables_dir, feature_head, split, batch_size)
    usable = newest.where(FC.unusable_reason().isNull()).select("sample_id", F.col("features").alias("cached"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _recorded(batch.sparkSession, f"{base}/rows").where(F.col("trigger") < batch_id)
        files = batch.dropDuplicates(["path"]).join(earlier.select("path"), "path", "left_anti")
        named = IF.classify_paths(files, classes, root).where(F.col("reason").isNull() & (F.col("split") == split))
        named = named.select("path", "label", "sample_id", "content").join(usable, "sample_id", "left")
        known = IF.decodable(named.where("cached is not null"))
        new = named.where("cached is null").drop("cached")
        rows = known.select("path", "label", "sample_id", F.col("cached").alias("features"), F.lit(False).alias(
            "computed")).unionByName(FX.file_features(new, feature_head).withColumn("computed", F.lit(True)))
        rows.write.mode("overwrite").parquet(f"{base}/rows/trigger={batch_id}")

    stream = table_stream(spark, tables_dir, "image_files", max_files_per_trigger)
    run_to_end(stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(handle))
    rows = _recorded(spark, f"{base}/rows")
    places = batched(ordered(rows.select("path", "label")), batch_size).select("path", "batch_id")
    out = rows.join(places, "path").select("path", "sample_id", "batch_id", "features", "computed")
    write_cache(out.select("*", F.lit(feature_head).alias("feature_head"), F.lit(split).alias("split"),
                           F.lit(int(batch_size)).alias("batch_size")), f"{base}/cache")
    return out
