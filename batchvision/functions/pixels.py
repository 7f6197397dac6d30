"""Pixel functions as Spark Column expressions over row-major interleaved RGB arrays.

Every function here builds an array expression (``transform``, ``sequence``, element access) that the JVM
evaluates, with no Python in the hot path.  An input array that a lambda indexes into is bound once (see
:func:`batchvision.session.bind`); otherwise the expression that makes it would run again for every element,
which makes a chain of steps quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import FLIP_P, NORMALIZE_MEAN, NORMALIZE_STD
from ..session import bind

CHANNELS = 3


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize(pixels, mean=NORMALIZE_MEAN, std=NORMALIZE_STD) -> Column:
    """(v / 255 - mean[c]) / std[c] for element i with c = i mod 3; length and order kept."""
    m = F.array(*[F.lit(float(x)) for x in mean])
    s = F.array(*[F.lit(float(x)) for x in std])
    return F.transform(_c(pixels), lambda v, i: (v.cast("double") / 255.0 - m[i % CHANNELS]) / s[i % CHANNELS])


def flip_draw(path, seed: int, epoch: int) -> Column:
    """Uniform draw in [0, 1): the first 8 hex digits of md5('{seed}:{epoch}:{path}') over 2^32.

    It depends only on the seed, epoch and path, never on partitioning or task retries.
    """
    text = F.concat(F.lit(f"{int(seed)}:{int(epoch)}:"), _c(path))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)


def hflip(pixels, width) -> Column:
    """Mirror an interleaved image left to right: out[y, x, c] = in[y, width-1-x, c]."""
    w = _c(width)

    def mirrored(p):
        return F.transform(p, lambda v, i: p[i + (w - 1 - 2 * (F.floor(i / CHANNELS) % w)) * CHANNELS])
    return bind(pixels, mirrored)


def random_hflip(pixels, width, draw, p: float = FLIP_P) -> Column:
    """Mirror when ``draw < p``, else keep the pixels."""
    return F.when(_c(draw) < F.lit(float(p)), hflip(pixels, width)).otherwise(_c(pixels))


def check_shape(pixels, height, width) -> Column:
    """The pixels unchanged, or a runtime error when the length is not height * width * 3."""
    p = _c(pixels)
    return F.when(F.size(p) == _c(height) * _c(width) * CHANNELS, p).otherwise(
        F.raise_error(F.concat(F.lit("pixel count does not match height*width*3: "), F.size(p).cast("string"))))


def to_hwc(pixels, height, width) -> Column:
    """Nested array image[y][x][c] = pixels[(y*width + x)*3 + c]; a size mismatch raises an error."""
    p = check_shape(pixels, height, width)
    h, w = _c(height), _c(width)
    return F.transform(F.array(p), lambda q: F.transform(
        F.sequence(F.lit(0), h - 1),
        lambda y: F.transform(F.sequence(F.lit(0), w - 1),
                              lambda x: F.slice(q, (y * w + x) * CHANNELS + 1, CHANNELS))))[0]


def to_chw(pixels, height, width) -> Column:
    """Channel planes: chw[c*H*W + y*W + x] = pixels[(y*W + x)*3 + c]."""
    hw = _c(height) * _c(width)
    return bind(pixels, lambda p: F.transform(F.sequence(F.lit(0), hw * CHANNELS - 1),
                                              lambda j: p[(j % hw) * CHANNELS + F.floor(j / hw)]))


def from_chw(chw, height, width) -> Column:
    """Inverse of :func:`to_chw`: back to interleaved order."""
    hw = _c(height) * _c(width)
    return bind(chw, lambda p: F.transform(F.sequence(F.lit(0), hw * CHANNELS - 1),
                                           lambda i: p[(i % CHANNELS) * hw + F.floor(i / CHANNELS)]))


def plane(pixels, c: int) -> Column:
    """One channel plane in row-major order."""
    return bind(pixels, lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / CHANNELS) - 1),
                                              lambda k: p[k * CHANNELS + c]))


def to_uint8(values) -> Column:
    """Real values to bytes the way a C byte cast does: truncate toward zero, then wrap modulo 256."""
    return F.transform(_c(values), lambda w: F.pmod(F.when(w >= 0, F.floor(w)).otherwise(F.ceil(w)), 256)
                       .cast("int"))


def to_bgr_bytes(pixels) -> Column:
    """The image bytes in row-major order with each pixel's channels stored as B, G, R."""
    bgr = bind(pixels, lambda p: F.transform(p, lambda v, i: p[i - i % CHANNELS + (CHANNELS - 1 - i % CHANNELS)]))
    return F.unhex(F.concat_ws("", F.transform(bgr, lambda v: F.lpad(F.hex(v), 2, "0"))))


def centre_crop(pixels, height, width, size_h: int, size_w: int) -> Column:
    """Keep rows top..top+size_h-1 and columns left..left+size_w-1, top/left = (side - size) div 2.

    An image smaller than the crop raises an error.
    """
    h, w = _c(height), _c(width)
    top, left = F.floor((h - size_h) / 2), F.floor((w - size_w) / 2)

    def rows(p):
        return F.flatten(F.transform(F.sequence(top, top + size_h - 1), lambda y: F.slice(
            p, ((y * w + left) * CHANNELS + 1).cast("int"), size_w * CHANNELS)))
    return F.when((h >= size_h) & (w >= size_w), bind(pixels, rows)).otherwise(
        F.raise_error(F.lit(f"image smaller than the {size_h}x{size_w} crop")))


def _channel_value(p: Column, c: int):
    return lambda k: p[k * CHANNELS + c].cast("bigint")


def channel_sums(pixels) -> list[Column]:
    """Per channel: (count, sum of v, sum of v^2) of one image as exact integers."""
    p = _c(pixels)
    out = []
    for c in range(CHANNELS):
        vals = F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / CHANNELS) - 1), _channel_value(p, c))
        out.append((F.size(vals).cast("bigint"),
                    F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v),
                    F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v * v)))
    return out
