"""The image-folder jobs against plain Python over the stored listing, and PNG files of known pixels."""

import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from batchvision.functions import transforms as TR
from batchvision.plans import comparisons, images
from batchvision.schema import DATASET_ROOT, SPLITS
from batchvision.session import read_table
from batchvision.sources import png
from batchvision.streaming import batches as SB
from batchvision.streaming.featurize import stream_featurize


def png_file(width, height, color, depth, lines, palette=None):
    """A PNG of the given scan lines, each with its filter byte."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    head = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, 0))
    return (b"\x89PNG\r\n\x1a\n" + head + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(b"".join(lines))) + chunk(b"IEND", b""))


def test_decoder_on_files_of_known_pixels():
    # two pixels by two; the second line uses each filter type in turn, for the pixels 11..16
    want = [1, 2, 3, 4, 5, 6, 11, 12, 13, 14, 15, 16]
    up, raw = want[:6], want[6:]
    left = [0, 0, 0, *raw[:3]]
    corner = [0, 0, 0, *up[:3]]

    def paeth(a, b, c):
        return min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
    predicted = [[0] * 6, left, up, [(a + b) // 2 for a, b in zip(left, up)],
                 [paeth(a, b, c) for a, b, c in zip(left, up, corner)]]
    for kind, p in enumerate(predicted):
        line = bytes([kind, *((v - q) % 256 for v, q in zip(raw, p))])
        assert list(png.decode_many([png_file(2, 2, 2, 8, [bytes([0, *up]), line])])[0][2]) == want
    others = [png_file(2, 1, 0, 8, [bytes([0, 7, 9])]), png_file(2, 1, 4, 8, [bytes([0, 7, 1, 9, 2])]),
              png_file(1, 1, 6, 8, [bytes([0, 3, 4, 5, 0])]),
              png_file(2, 1, 3, 8, [bytes([0, 1, 0])], palette=bytes([1, 2, 3, 7, 8, 9]))]
    assert [list(d[2]) for d in png.decode_many(others)] == [[7, 7, 7, 9, 9, 9], [7, 7, 7, 9, 9, 9], [3, 4, 5],
                                                             [7, 8, 9, 1, 2, 3]]
    assert png.decode_many([others[0][:-20], b"", b"text"]) == [None, None, None]


@pytest.fixture(scope="module")
def sorted_files(spark, data_root):
    """Each stored file's reason or (split, class, label, sample id), by rules written out again here."""
    tables = f"{data_root}/sf0.01"
    labels = {r["class_name"]: r["label"] for r in read_table(spark, tables, "class_list").collect()}
    out = {}
    for r in read_table(spark, tables, "image_files").collect():
        name = r["path"].rsplit("/", 1)[1]
        parts = r["path"].removeprefix(DATASET_ROOT + "/").split("/")
        if not name.endswith(".png"):
            out[r["path"]] = "not_png"
        elif not r["path"].startswith(DATASET_ROOT + "/") or len(parts) != 3 or parts[0] not in SPLITS:
            out[r["path"]] = "bad_location"
        elif parts[1] not in labels:
            out[r["path"]] = "unknown_class"
        elif not r["length"]:
            out[r["path"]] = "empty"
        elif png.decode_many([bytes(r["content"])])[0] is None:
            out[r["path"]] = "undecodable"
        else:
            stem = name[:-4]
            number = int(stem) if stem.isascii() and stem.isdigit() else None
            out[r["path"]] = (parts[0], parts[1], labels[parts[1]], number)
    return tables, labels, out


def test_ingest_report_and_balance(spark, sorted_files):
    tables, labels, files = sorted_files
    good = {p: v for p, v in files.items() if isinstance(v, tuple)}
    samples = images.ingest_image_folder(spark, tables).select("path", "split", "class_name", "label", "sample_id")
    assert {r[0]: tuple(r[1:]) for r in samples.collect()} == good
    assert {r["path"]: r["reason"] for r in images.invalid_file_report(spark, tables).collect()} == {
        p: v for p, v in files.items() if isinstance(v, str)}
    counts, totals = Counter((v[0], v[2]) for v in good.values()), Counter(v[0] for v in good.values())
    assert {(r["split"], r["label"]): (r["n"], r["share"]) for r in images.class_balance_by_split(spark, tables).collect()
            } == {(s, k): (counts[s, k], counts[s, k] / totals[s]) for s in SPLITS for k in labels.values()}
    order = sorted((v[2], p.encode(), p) for p, v in good.items() if v[0] == "train")
    assert {r["path"]: r["seq"] for r in images.order_samples(spark, tables).collect()} == {
        p: i for i, (*_, p) in enumerate(order)}


def test_every_accepted_file_is_exported(spark, sorted_files, tmp_path):
    tables, _, files = sorted_files
    got = {r["rel_path"]: list(r["pixels"]) for r in images.export_images(spark, tables, str(tmp_path / "out")).collect()}
    want = {r["path"].removeprefix(DATASET_ROOT + "/"): list(r["pixels"]) for r in images.accepted(spark, tables).collect()}
    assert got == want and any("/_" in p for p in got)
    with pytest.raises(ValueError):
        images.export_images(spark, tables, f"{DATASET_ROOT}/")


def test_empty_listing_gives_empty_results(spark, sorted_files, tmp_path):
    tables = sorted_files[0]
    read_table(spark, tables, "image_files").limit(0).write.parquet(f"{tmp_path}/image_files.parquet")
    read_table(spark, tables, "class_list").write.parquet(f"{tmp_path}/class_list.parquet")
    assert images.assign_batches(spark, str(tmp_path)).count() == 0
    assert [r["n"] for r in images.class_balance_by_split(spark, str(tmp_path)).collect()] == [0] * 30


def test_nested_chains_are_checked():
    with pytest.raises(ValueError):
        TR.Compose([TR.Normalize(), TR.Compose([TR.RandomHorizontalFlip(), TR.Resize()])])


def test_a_restart_repeats_no_finished_batch(spark, odd, tmp_path):
    calls = []

    def callback(batch_id, rows):
        if batch_id == 2 and 2 not in calls:
            calls.append(batch_id)
            raise RuntimeError("stopped for the test")
        calls.append(batch_id)
        return SB.record_batch(batch_id, rows)

    with pytest.raises(Exception, match="stopped for the test"):
        SB.stream_batches(spark, odd, batch_size=8, callback=callback, out_dir=str(tmp_path))
    done = SB.stream_batches(spark, odd, batch_size=8, callback=callback, out_dir=str(tmp_path)).count()
    assert calls == [0, 1, 2, *range(2, done)]


def test_image_errors_and_deliveries(spark, sorted_files):
    tables, _, files = sorted_files
    scored = Counter(tuple(r) for r in read_table(spark, tables, "predictions").dropDuplicates().where(
        "prediction is not null").select("split", "sample_id", "prediction").collect())
    by_image = {}
    for (split, sample, guess), n in scored.items():
        by_image.setdefault((split, sample), {})[guess] = n
    want = {}
    for path, v in files.items():
        if isinstance(v, tuple) and v[0] != "train":
            guesses = by_image.get((v[0], v[3]), {}) if v[3] is not None else {}
            wrong = {g: n for g, n in guesses.items() if g != v[2]}
            total, bad = sum(guesses.values()), sum(wrong.values())
            want[path] = (v[0], v[2], total, bad, bad / total if total else 0.0,
                          min(wrong, key=lambda g: (-wrong[g], g)) if wrong else None)
    assert {r[0]: tuple(r[1:]) for r in comparisons.image_error_report(spark, tables).collect()} == want
    delivered = comparisons.wire_delivery_check(spark, tables).collect()
    assert {r["path"] for r in delivered} == {p for p, v in files.items() if isinstance(v, tuple) and v[0] == "train"}
    assert all((r["deliveries"] == 0) == (r["first_received_at"] is None) for r in delivered)
    assert sum(r["deliveries"] for r in delivered) > 0


def test_runs_are_compared(spark, sorted_files):
    tables = sorted_files[0]
    rows = comparisons.compare_runs(spark, tables).collect()
    assert sorted(r["run_id"] for r in rows) == sorted(r[0] for r in read_table(spark, tables, "runs").select("run_id").collect())
    from batchvision.plans import evaluation
    scores = [r for r in evaluation.evaluation_summary(spark, tables).collect() if r["n"]]
    for r in rows:
        own = [(-s["accuracy"], s["ckpt_tag"]) for s in scores if s["run_id"] == r["run_id"] and s["split"] == "valid"]
        assert r["best_tag"] == (min(own)[1] if own else None)
        test = {s["ckpt_tag"]: s["f1"] for s in scores if s["run_id"] == r["run_id"] and s["split"] == "test"}
        assert r["test_f1"] == pytest.approx(test.get(r["best_tag"]))
