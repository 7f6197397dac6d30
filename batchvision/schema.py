"""Fixed schemas and constants of the image-classification workload."""

from __future__ import annotations

from pyspark.sql import types as T

# Class folder names in label order (label = position in this list).
CLASS_NAMES = (
    "airplane", "automobile", "bird", "cat", "deer", "dog", "frog", "horse", "ship", "truck",
)

# The folder that holds the split folders of the image dataset.
DATASET_ROOT = "file:/datasets/tenclass-32"

# The three dataset splits a class folder may sit in.
SPLITS = ("train", "valid", "test")

# Per-channel (R, G, B) mean and standard deviation of the training images, on the 0-1 scale.
NORMALIZE_MEAN = (0.4913997551666284, 0.48215855929893703, 0.4465309133731618)
NORMALIZE_STD = (0.24703225141799082, 0.24348516474564, 0.26158783926049628)

# Default probability of a horizontal flip in the augmentation chain.
FLIP_P = 0.345

# Probabilities are clipped to this range before taking a logarithm.
LOG_EPS = 1e-15

IMAGE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_LIST_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

WIRE_LINES_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("value", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("max_epochs", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("ckpt_interval", T.IntegerType()),
    T.StructField("ckpt_interval_batch", T.IntegerType()),
    T.StructField("feature_head", T.StringType()),
    T.StructField("seed", T.LongType()),
])

TRAIN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("ckpt_tag", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

FEATURE_CACHE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("feature_head", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("written_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "image_files": IMAGE_FILES_SCHEMA,
    "class_list": CLASS_LIST_SCHEMA,
    "wire_lines": WIRE_LINES_SCHEMA,
    "runs": RUNS_SCHEMA,
    "train_log": TRAIN_LOG_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "feature_cache": FEATURE_CACHE_SCHEMA,
}

# Schema of one decoded sample, the output of the image-folder ingest.
SAMPLE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])
