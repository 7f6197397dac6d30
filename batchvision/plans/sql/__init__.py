"""DuckDB SQL stating what some jobs return, one ``<query>.sql`` file per job, over the stored tables as views."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Streaming jobs whose final result, once the whole input is read, is the result of a batch job.
STREAM_EQUIVALENTS = {
    "stream_dedupe_predictions": "dedupe_predictions",
    "stream_evaluate": "evaluation_summary",
    "stream_confusion_matrix": "confusion_matrix",
    "stream_running_metrics": "running_metrics",
}


def reference_sql() -> dict[str, str]:
    """Map of job name to its SQL text."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    for stream_job, batch_job in STREAM_EQUIVALENTS.items():
        out[stream_job] = out[batch_job]
    return out
