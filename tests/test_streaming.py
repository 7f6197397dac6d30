"""Streaming jobs: the final result equals the batch result, restarts add nothing, trigger sizes and arrival
order change nothing."""

import hashlib
import json
import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from batchvision.plans import images
from batchvision.plans.sql import reference_sql
from batchvision.schema import TABLE_SCHEMAS
from batchvision.session import few_records, read_table
from batchvision.streaming import batches as SB
from batchvision.streaming import evaluation as SE
from batchvision.streaming import training as ST

from oracle import assert_same, duck

STREAM_JOBS = {
    "stream_dedupe_predictions": SE.stream_dedupe_predictions,
    "stream_evaluate": SE.stream_evaluate,
    "stream_confusion_matrix": SE.stream_confusion_matrix,
    "stream_running_metrics": ST.stream_running_metrics,
}


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_job_matches_sql(spark, data_root, which, name):
    tables = f"{data_root}/{which}"
    assert_same(STREAM_JOBS[name](spark, tables), duck(tables), reference_sql()[name], tol=1e-9)


def _split_table(spark, tables, name, parts, order_col=None, descending=False):
    """A copy of ``tables`` whose table ``name`` is cut into ``parts`` files (sorted by ``order_col``)."""
    out = tempfile.mkdtemp(prefix="bv-split-")
    for t in ("class_list", "image_files", "predictions", "train_log", "wire_lines", "runs"):
        if t != name:
            os.symlink(f"{tables}/{t}.parquet", f"{out}/{t}.parquet")
    df = read_table(spark, tables, name)
    if order_col:
        c = F.col(order_col).desc() if descending else F.col(order_col)
        df = df.repartitionByRange(parts, c)
    else:
        df = df.repartition(parts)
    df.write.parquet(f"{out}/{name}.parquet")
    return out


def test_running_metrics_ignore_arrival_order_and_trigger_size(spark, odd):
    # newest ticks first, one file per trigger: every late tick renumbers the ticks after it
    shuffled = _split_table(spark, odd, "train_log", 4, "batch_time", descending=True)
    got = ST.stream_running_metrics(spark, shuffled, max_files_per_trigger=1)
    assert_same(got, duck(odd), reference_sql()["running_metrics"], tol=1e-9)


def test_few_records_need_no_python_worker(spark, capsys):
    table = few_records(spark, [{"n": 3, "batch_id": 1, "first_seq": 0}, {"batch_id": 2}], SB.RECORD_SCHEMA)
    assert table.schema == SB.RECORD_SCHEMA and [tuple(r) for r in table.collect()] == [(1, 3, 0, None), (2, None, None, None)]
    table.explain()
    assert "LocalTableScan" in capsys.readouterr().out
    assert few_records(spark, [], SB.RECORD_SCHEMA).count() == 0


def test_running_means_skip_missing_values_and_keep_nan(spark, scratch):
    at = lambda hour: datetime(2026, 1, 1, hour, tzinfo=timezone.utc)
    log = [("r", at(1), 8, None, 1.0, 0.5, 0.5, 0.5), ("r", at(1), 9, 0.5, 2.0, 0.5, 0.5, 0.5),
           ("r", at(2), 8, 1.0, math.nan, 0.5, 0.5, 0.5), ("r", at(3), 8, 0.0, 3.0, 0.5, 0.5, 0.5)]
    spark.createDataFrame(log, TABLE_SCHEMAS["train_log"]).write.parquet(f"{scratch}/train_log.parquet")
    got = sorted(ST.stream_running_metrics(spark, scratch).collect(), key=lambda r: r.batch_no)
    assert [(r.batch_no, r.smooth_accuracy, str(r.smooth_loss)) for r in got] == [
        (1, None, "1.0"), (2, 0.5, "1.5"), (3, 0.75, "nan"), (4, 0.5, "nan")]


def test_dedupe_restart_and_replayed_files_add_nothing(spark, odd, scratch):
    split = _split_table(spark, odd, "predictions", 3)
    first = SE.stream_dedupe_predictions(spark, split, out_dir=scratch, max_files_per_trigger=1).count()
    # a replayed micro-batch: the same rows arrive again in a new file, much later
    read_table(spark, odd, "predictions").write.mode("append").parquet(f"{split}/predictions.parquet")
    again = SE.stream_dedupe_predictions(spark, split, out_dir=scratch)
    assert again.count() == first
    _same(again, read_table(spark, odd, "predictions").dropDuplicates())


def test_stream_evaluate_resumes_counts(spark, odd, scratch):
    split = _split_table(spark, odd, "predictions", 3)
    SE.stream_evaluate(spark, split, out_dir=scratch, max_files_per_trigger=1)
    read_table(spark, odd, "predictions").write.mode("append").parquet(f"{split}/predictions.parquet")
    got = SE.stream_evaluate(spark, split, out_dir=scratch)
    assert_same(got, duck(odd), reference_sql()["evaluation_summary"], tol=1e-9)


def _expected_batches(spark, tables, b):
    return (images.assign_batches(spark, tables, "train", b).groupBy("batch_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def test_stream_batches_one_trigger(spark, odd):
    _same(SB.stream_batches(spark, odd, batch_size=16), _expected_batches(spark, odd, 16))


def test_stream_batches_many_triggers_and_restart(spark, sf001, scratch):
    split = _split_table(spark, sf001, "image_files", 3)
    calls = []

    def callback(batch_id, rows):
        calls.append(batch_id)
        return SB.record_batch(batch_id, rows)

    got = SB.stream_batches(spark, split, batch_size=16, callback=callback, out_dir=scratch,
                            max_files_per_trigger=1).orderBy("batch_id").collect()
    assert calls == sorted(calls) == list(range(len(calls)))
    n = images.order_samples(spark, sf001, "train").count()
    assert [r.batch_id for r in got] == list(range(math.ceil(n / 16)))
    assert all(r.first_seq == 16 * r.batch_id for r in got)
    assert sum(r.n for r in got) == n
    SB.stream_batches(spark, split, batch_size=16, callback=callback, out_dir=scratch)
    assert len(calls) == len(got)


def test_stream_batches_skip_empty_triggers(spark, odd, scratch):
    SB.stream_batches(spark, odd, batch_size=16, out_dir=scratch)
    calls = []
    SB.stream_batches(spark, odd, batch_size=16, out_dir=scratch, callback=lambda k, rows: calls.append(k))
    assert calls == []
