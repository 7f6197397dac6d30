"""Image transforms as DataFrame steps, and a chain that applies them left to right.

A transform maps a DataFrame with ``height``, ``width`` and ``pixels`` (plus any other columns, kept as they
are) to one with the same columns.  Each declares whether it expects byte pixels (0-255) and whether it
produces them, so a chain is checked before any row is read: a byte-only step such as resize or the byte cast
after normalization is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import FLIP_P, NORMALIZE_MEAN, NORMALIZE_STD
from . import pixels as P
from .resize import resize_images


class Transform:
    """One step of a chain.  ``needs_bytes``: input must be 0-255 integers; ``makes_real``: output is real."""

    name = "transform"
    needs_bytes = False
    makes_real = False

    def apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def __repr__(self) -> str:
        return self.name


class Normalize(Transform):
    name = "normalize"
    makes_real = True

    def __init__(self, mean=NORMALIZE_MEAN, std=NORMALIZE_STD):
        self.mean, self.std = tuple(mean), tuple(std)

    def apply(self, df):
        return df.withColumn("pixels", P.normalize("pixels", self.mean, self.std))


class RandomHorizontalFlip(Transform):
    """Mirror with probability ``p``, drawn per (seed, epoch, path).  Adds ``draw`` and ``flipped``."""

    name = "random_horizontal_flip"

    def __init__(self, p: float = FLIP_P, seed: int = 42, epoch: int = 0, path_col: str = "path"):
        self.p, self.seed, self.epoch, self.path_col = p, seed, epoch, path_col

    def apply(self, df):
        df = df.withColumn("draw", P.flip_draw(self.path_col, self.seed, self.epoch))
        df = df.withColumn("flipped", F.col("draw") < F.lit(float(self.p)))
        return df.withColumn("pixels", F.when(F.col("flipped"), P.hflip("pixels", "width"))
                             .otherwise(F.col("pixels")))


class Resize(Transform):
    name = "resize"
    needs_bytes = True

    def __init__(self, height: int = 32, width: int = 32):
        self.height, self.width = height, width

    def apply(self, df):
        return resize_images(df, self.height, self.width)


class ToUint8(Transform):
    """The byte cast: truncate toward zero, wrap modulo 256.  Only valid before normalization."""

    name = "to_uint8"
    needs_bytes = True

    def apply(self, df):
        return df.withColumn("pixels", P.to_uint8("pixels"))


class ColumnTransform(Transform):
    """A user's own step from a function of (pixels, height, width) Columns to (pixels, height, width) Columns.

    The function may change the shape; the new height and width come from it.
    """

    def __init__(self, fn: Callable[[Column, Column, Column], tuple], name: str = "custom",
                 needs_bytes: bool = False, makes_real: bool = False):
        self.fn, self.name, self.needs_bytes, self.makes_real = fn, name, needs_bytes, makes_real

    def apply(self, df):
        pixels, height, width = self.fn(F.col("pixels"), F.col("height"), F.col("width"))
        df = df.withColumn("_new_pixels", pixels).withColumn("_new_height", height).withColumn("_new_width", width)
        return (df.withColumn("pixels", F.col("_new_pixels")).withColumn("height", F.col("_new_height"))
                .withColumn("width", F.col("_new_width")).drop("_new_pixels", "_new_height", "_new_width"))


class CentreCrop(ColumnTransform):
    def __init__(self, height: int = 24, width: int = 24):
        super().__init__(lambda p, h, w: (P.centre_crop(p, h, w, height, width), F.lit(height), F.lit(width)),
                         name="centre_crop")


def single_steps(steps: Sequence[Transform]) -> list[Transform]:
    """The steps of a chain, with those of chains inside it in their place."""
    return [x for s in steps for x in (single_steps(s.steps) if isinstance(s, Compose) else [s])]


def check_chain(steps: Sequence[Transform]) -> None:
    """Raise ``ValueError`` when a step that needs byte pixels follows one that makes real values."""
    real = False
    for s in single_steps(steps):
        if s.needs_bytes and real:
            raise ValueError(f"{s.name} cannot follow a step that makes real-valued pixels (chain {list(steps)})")
        real = real or s.makes_real


class Compose(Transform):
    name = "compose"

    def __init__(self, steps: Sequence[Transform] = ()):
        self.steps = list(steps)
        check_chain(self.steps)
        self.makes_real = any(s.makes_real for s in self.steps)
        self.needs_bytes = bool(self.steps) and self.steps[0].needs_bytes

    def apply(self, df):
        for s in self.steps:
            df = s.apply(df)
        return df


def default_chain(seed: int = 42, epoch: int = 0, p: float = FLIP_P) -> Compose:
    """The training augmentation: a random horizontal flip, then normalization."""
    return Compose([RandomHorizontalFlip(p=p, seed=seed, epoch=epoch), Normalize()])
