"""Session helpers: the shared work folder, table reading and expressions that are evaluated once."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schema import TABLE_SCHEMAS


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="batchvision-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/batchvision/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Turn a ``file:`` URI into a plain path for Python file APIs; other paths pass through."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its fixed schema when it is one of this workload's tables."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def few_records(spark: SparkSession, records: list[dict], schema: T.StructType) -> DataFrame:
    """A table of a few records; missing values are null.

    It goes to Spark as Arrow data, which no Python worker has to read, so that writing it takes a fraction of the time.
    """
    if not records:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.Table.from_pylist([{c: r.get(c) for c in schema.names} for r in records]), schema)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def bind(col: Column | str, fn) -> Column:
    """Evaluate ``fn`` on ``col`` with the input bound once.

    Catalyst inlines nested projections, so an array indexed inside a lambda would otherwise be rebuilt for
    every element.  Wrapping the value in a one-element array and transforming that array evaluates it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.array(c), fn)[0]


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
