"""Evaluation and training-history jobs agree with their DuckDB statements on the stored tables."""

import pytest

from batchvision.plans import comparisons, evaluation, training
from batchvision.plans.images import accepted
from batchvision.plans.sql import reference_sql

JOBS = {
    "accuracy": evaluation.accuracy,
    "log_loss": evaluation.log_loss,
    "precision": evaluation.precision,
    "recall": evaluation.recall,
    "confusion_matrix": evaluation.confusion_matrix,
    "evaluation_summary": evaluation.evaluation_summary,
    "per_class_report": evaluation.per_class_report,
    "per_batch_metrics": evaluation.per_batch_metrics,
    "dedupe_predictions": evaluation.dedupe_predictions,
    "batch_counts": evaluation.batch_counts,
    "running_metrics": training.running_metrics,
    "assign_epochs": training.assign_epochs,
    "checkpoint_marks": training.checkpoint_marks,
    "training_history": training.training_history,
    "run_progress": training.run_progress,
}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_coverage_counts_each_image_once(spark, data_root, scratch, which):
    tables, todo = f"{data_root}/{which}", f"{scratch}/todo"
    images = {(r["split"], r["sample_id"]) for r in accepted(spark, tables).select("split", "sample_id").collect()
              if r["sample_id"] is not None}
    groups = {}
    for r in set(evaluation.dedupe_predictions(spark, tables).select(
            "run_id", "ckpt_tag", "split", "sample_id", "prediction", "batch_id", "scored_at").collect()):
        groups.setdefault((r["run_id"], r["ckpt_tag"], r["split"]), {}).setdefault(r["sample_id"], []).append(r["prediction"])
    found = {(r["run_id"], r["ckpt_tag"], r["split"]): r
             for r in comparisons.evaluation_coverage(spark, tables, todo).collect()}
    assert found.keys() == groups.keys()
    listed = {}
    for r in spark.read.parquet(todo).collect():
        listed.setdefault((r["run_id"], r["ckpt_tag"], r["split"]), {})[r["sample_id"]] = r["reason"]
    for key, rows in groups.items():
        own = {i for split, i in images if split == key[2]}
        scored = {i for i in own & rows.keys() if any(p is not None for p in rows[i])}
        todo_rows = {i: "failed" if i in rows else "missing" for i in own - scored}
        assert listed.get(key, {}) == todo_rows
        r = found[key]
        assert (r["images"], r["scored"], r["failed"], r["missing"], r["unknown"]) == (
            len(own), len(scored), len(own & rows.keys()) - len(scored), len(own - rows.keys()), len(rows.keys() - own))


def test_every_sql_has_a_job():
    from test_streaming import STREAM_JOBS

    assert set(reference_sql()) <= set(JOBS) | set(STREAM_JOBS)
