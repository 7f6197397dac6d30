"""Pixel jobs over the accepted images of the labelled image folder: transforms, layouts, statistics."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pixels as P
from ..functions import transforms as TR
from ..schema import FLIP_P
from ..session import bind
from .images import accepted


def normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted image scaled to 0-1 and standardized per channel."""
    df = TR.Normalize().apply(accepted(spark, tables_dir))
    return df.select("path", "height", "width", "pixels")


def resize(spark: SparkSession, tables_dir: str, height: int = 32, width: int = 32) -> DataFrame:
    """Every accepted image resampled to ``height`` x ``width`` with the bicubic kernel."""
    df = accepted(spark, tables_dir).select("path", "height", "width", "pixels")
    return TR.Resize(height, width).apply(df)


def random_horizontal_flip(spark: SparkSession, tables_dir: str, p: float = FLIP_P, seed: int = 42,
                           epoch: int = 0) -> DataFrame:
    """Each accepted image mirrored when its reproducible draw falls below ``p``."""
    df = TR.RandomHorizontalFlip(p, seed, epoch).apply(accepted(spark, tables_dir))
    return df.select("path", "draw", "flipped", "pixels")


def compose_transforms(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """The default chain (random flip, then normalize) over every accepted image."""
    df = TR.default_chain(seed, epoch).apply(accepted(spark, tables_dir))
    return df.select("path", "height", "width", "pixels")


def flatten_reshape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image as a height x width x channel nested array."""
    df = accepted(spark, tables_dir)
    return df.select("path", P.to_hwc("pixels", "height", "width").alias("image"))


def transpose_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image in channel-plane order, and its red, green and blue planes."""
    df = accepted(spark, tables_dir)
    return df.select("path", P.to_chw("pixels", "height", "width").alias("chw"),
                     P.plane("pixels", 0).alias("red"), P.plane("pixels", 1).alias("green"),
                     P.plane("pixels", 2).alias("blue"))


def to_uint8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte cast applied to real stand-in values w = v * 1.37 - 20.5 of each image."""
    df = accepted(spark, tables_dir)
    real = F.transform("pixels", lambda v: v.cast("double") * 1.37 - 20.5)
    return df.select("path", P.to_uint8(real).alias("pixels"))


def channel_stats(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Mean and population standard deviation of each channel (values v/255) over one split's images.

    Sums are exact integers until the last step, so the result does not depend on the summation order.
    """
    df = accepted(spark, tables_dir, split)
    sums = P.channel_sums("pixels")
    per = df.select(*[F.struct(n.alias("n"), s.alias("s"), q.alias("q")).alias(f"c{c}")
                      for c, (n, s, q) in enumerate(sums)])
    tot = per.agg(*[F.struct(F.sum(f"c{c}.n").alias("n"), F.sum(F.col(f"c{c}.s").cast("decimal(38,0)")).alias("s"),
                             F.sum(F.col(f"c{c}.q").cast("decimal(38,0)")).alias("q")).alias(f"c{c}")
                    for c in range(3)])
    rows = tot.select(F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"c{c}.n").alias("n"),
                                                   F.col(f"c{c}.s").alias("s"), F.col(f"c{c}.q").alias("q"))
                                          for c in range(3)])).alias("r")).select("r.*")
    n = F.col("n").cast("decimal(38,0)")
    var_num = (n * F.col("q") - F.col("s") * F.col("s")).cast("double")
    n_d = F.col("n").cast("double")
    return rows.select(
        F.col("channel").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.col("s").cast("double") / n_d / 255.0).alias("mean"),
        (F.sqrt(F.greatest(var_num, F.lit(0.0)) / (n_d * n_d)) / 255.0).alias("std"))


def augmented_channel_means(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Per training class and channel after the default chain: value count, mean value and mean value * x."""
    df = TR.default_chain(seed, epoch).apply(accepted(spark, tables_dir, "train"))
    # two sums per image and channel, so that three rows per image are grouped
    def sums(c: int):
        plane = F.col(f"plane{c}")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        return F.struct(F.lit(c).alias("channel"), F.size(plane).alias("n"), total(plane).alias("v"),
                        total(F.transform(plane, lambda v, i: v * (i % F.col("width")))).alias("vx"))
    planes = bind("pixels", lambda p: F.struct(*[P.plane(p, c).alias(f"plane{c}") for c in range(3)]))
    per = df.select("label", "width", F.explode(F.array(planes)).alias("p")).select("label", "width", "p.*")
    per = per.select("label", F.inline(F.array(*[sums(c) for c in range(3)])))
    n = F.sum("n")
    return per.groupBy("label", "channel").agg(n.alias("n"), (F.sum("v") / n).alias("avg_v"),
                                               (F.sum("vx") / n).alias("avg_vx"))


def custom_transform(spark: SparkSession, tables_dir: str, size: int = 24) -> DataFrame:
    """A user's own step in the chain: here a centre crop to ``size`` x ``size``."""
    df = TR.Compose([TR.CentreCrop(size, size)]).apply(accepted(spark, tables_dir))
    return df.select("path", "height", "width", "pixels")


def to_labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image as a dense ML feature vector of its raw pixel values, with its integer label."""
    df = accepted(spark, tables_dir)
    return df.select("path", array_to_vector(F.transform("pixels", lambda v: v.cast("double"))).alias("features"),
                     "label")


def to_image_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image in the binary image-struct layout (BGR bytes, mode 16) of Spark's image source."""
    df = accepted(spark, tables_dir)
    img = F.struct(F.col("path").alias("origin"), F.col("height").alias("height"), F.col("width").alias("width"),
                   F.lit(3).alias("nChannels"), F.lit(16).alias("mode"), P.to_bgr_bytes("pixels").alias("data"))
    return df.select("path", img.alias("image"))
