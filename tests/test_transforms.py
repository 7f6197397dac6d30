"""Pixel jobs against NumPy versions of the same rules, on the accepted images of the stored tables."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from batchvision.functions import transforms as TR
from batchvision.plans import images, transforms
from batchvision.schema import NORMALIZE_MEAN, NORMALIZE_STD


@pytest.fixture(scope="module")
def odd_images(spark, data_root):
    rows = images.select_split(spark, f"{data_root}/odd", "train").collect()
    rows += images.select_split(spark, f"{data_root}/odd", "valid").collect()
    rows += images.select_split(spark, f"{data_root}/odd", "test").collect()
    return {r.path: r for r in rows}


def _arr(r):
    return np.asarray(r.pixels, dtype=np.int64).reshape(r.height, r.width, 3)


def _draw(path, seed=42, epoch=0):
    return int(hashlib.md5(f"{seed}:{epoch}:{path}".encode()).hexdigest()[:8], 16) / 2 ** 32


def _norm(a):
    return (a / 255.0 - np.array(NORMALIZE_MEAN)) / np.array(NORMALIZE_STD)


def test_normalize_checks(spark):
    df = spark.createDataFrame([("a", 1, 2, [0, 0, 0, 255, 255, 255])], "path string, height int, width int, "
                                                                       "pixels array<int>")
    out = TR.Normalize().apply(df).first().pixels
    assert np.allclose(out, [-1.989213, -1.980238, -1.707002, 2.058841, 2.126788, 2.115806], atol=1e-6)


def test_flip_normalize_and_chain(spark, data_root, odd_images):
    tables = f"{data_root}/odd"
    flips = {r.path: r for r in transforms.random_horizontal_flip(spark, tables).collect()}
    chain = {r.path: r for r in transforms.compose_transforms(spark, tables).collect()}
    norm = {r.path: r for r in transforms.normalize(spark, tables).collect()}
    assert set(flips) == set(odd_images) == set(chain) == set(norm)
    for path, r in odd_images.items():
        a = _arr(r)
        d = _draw(path)
        assert flips[path].draw == pytest.approx(d, abs=0) and flips[path].flipped == (d < 0.345)
        f = a[:, ::-1, :] if d < 0.345 else a
        assert list(flips[path].pixels) == f.reshape(-1).tolist()
        assert np.allclose(norm[path].pixels, _norm(a).reshape(-1), rtol=1e-12, atol=1e-12)
        assert np.allclose(chain[path].pixels, _norm(f).reshape(-1), rtol=1e-12, atol=1e-12)


def test_chain_rules(spark):
    df = spark.createDataFrame([("a", 1, 2, [1, 2, 3, 4, 5, 6])], "path string, height int, width int, "
                                                                 "pixels array<int>")
    assert list(TR.Compose([]).apply(df).first().pixels) == [1, 2, 3, 4, 5, 6]
    with pytest.raises(ValueError):
        TR.Compose([TR.Normalize(), TR.Resize()])
    with pytest.raises(ValueError):
        TR.Compose([TR.Normalize(), TR.ToUint8()])


def test_layouts(spark, data_root, odd_images):
    tables = f"{data_root}/odd"
    hwc = {r.path: r.image for r in transforms.flatten_reshape(spark, tables).collect()}
    chw = {r.path: r for r in transforms.transpose_channels(spark, tables).collect()}
    u8 = {r.path: r.pixels for r in transforms.to_uint8(spark, tables).collect()}
    st = {r.path: r.image for r in transforms.to_image_struct(spark, tables).collect()}
    vec = {r.path: r for r in transforms.to_labeled_vectors(spark, tables).collect()}
    for path, r in odd_images.items():
        a = _arr(r)
        assert np.array_equal(np.asarray(hwc[path]), a)
        assert list(chw[path].chw) == a.transpose(2, 0, 1).reshape(-1).tolist()
        assert list(chw[path].red) == a[:, :, 0].reshape(-1).tolist()
        assert list(chw[path].blue) == a[:, :, 2].reshape(-1).tolist()
        w = a.reshape(-1) * 1.37 - 20.5
        assert list(u8[path]) == (np.trunc(w).astype(np.int64) % 256).tolist()
        assert bytes(st[path].data) == a[:, :, ::-1].astype(np.uint8).tobytes()
        assert (st[path].height, st[path].width, st[path].nChannels, st[path].mode) == (r.height, r.width, 3, 16)
        assert vec[path].features.toArray().tolist() == [float(v) for v in r.pixels]


def test_byte_cast_examples(spark):
    df = spark.createDataFrame([([2.7, -1.7, 256.0, 300.2],)], "v array<double>")
    from batchvision.functions.pixels import to_uint8
    assert list(df.select(to_uint8("v").alias("b")).first().b) == [2, 255, 0, 44]


def test_flatten_size_mismatch_fails(spark):
    from batchvision.functions.pixels import to_hwc
    df = spark.createDataFrame([(2, 2, [1, 2, 3])], "height int, width int, pixels array<int>")
    with pytest.raises(Exception):
        df.select(to_hwc("pixels", "height", "width")).collect()


def _resize_ref(a, oh, ow):
    def k(x):
        x = abs(x)
        if x <= 1:
            return 1.5 * x ** 3 - 2.5 * x ** 2 + 1
        if x < 2:
            return -0.5 * x ** 3 + 2.5 * x ** 2 - 4 * x + 2
        return 0.0

    def axis(n, m):
        s = n / m
        out = np.zeros((m, n))
        for j in range(m):
            c = (j + 0.5) * s
            ws = [k((i + 0.5 - c) / max(s, 1)) for i in range(n)]
            out[j] = np.array(ws) / sum(ws)
        return out
    h, w, _ = a.shape
    t = np.clip(np.floor(np.einsum("jx,yxc->yjc", axis(w, ow), a) + 0.5), 0, 255)
    return np.clip(np.floor(np.einsum("iy,yjc->ijc", axis(h, oh), t) + 0.5), 0, 255)


def test_channel_stats_and_class_means(spark, data_root, odd_images):
    tables = f"{data_root}/odd"
    train = [r for r in odd_images.values() if "/train/" in r.path]
    vals = np.concatenate([_arr(r).reshape(-1, 3) for r in train]) / 255.0
    got = {r.channel: r for r in transforms.channel_stats(spark, tables).collect()}
    for c in range(3):
        assert got[c].n == len(vals)
        assert got[c].mean == pytest.approx(vals[:, c].mean(), rel=1e-12)
        assert got[c].std == pytest.approx(vals[:, c].std(), rel=1e-9)
    means = {(r.label, r.channel): r for r in transforms.augmented_channel_means(spark, tables).collect()}
    acc = {}
    for r in train:
        a = _arr(r)
        f = a[:, ::-1, :] if _draw(r.path) < 0.345 else a
        v = _norm(f)
        x = np.broadcast_to(np.arange(r.width)[None, :], (r.height, r.width))
        for c in range(3):
            s = acc.setdefault((r.label, c), [0, 0.0, 0.0])
            s[0] += v[:, :, c].size
            s[1] += v[:, :, c].sum()
            s[2] += (v[:, :, c] * x).sum()
    assert set(means) == set(acc)
    for key, (n, sv, svx) in acc.items():
        assert means[key].n == n
        assert means[key].avg_v == pytest.approx(sv / n, rel=1e-9, abs=1e-12)
        assert means[key].avg_vx == pytest.approx(svx / n, rel=1e-9, abs=1e-12)


def test_centre_crop(spark, data_root, odd_images):
    out = {r.path: r for r in transforms.custom_transform(spark, f"{data_root}/odd").collect()}
    for path, r in odd_images.items():
        a = _arr(r)
        t, left = (r.height - 24) // 2, (r.width - 24) // 2
        assert (out[path].height, out[path].width) == (24, 24)
        assert list(out[path].pixels) == a[t:t + 24, left:left + 24].reshape(-1).tolist()


class OneBatch:
    """Stands in for a table and keeps the function that runs over its batches."""

    schema = T.StructType([T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("pixels", T.ArrayType(T.IntegerType()))])
    columns = schema.names

    def mapInArrow(self, run, schema):
        return run
