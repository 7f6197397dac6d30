"""Shared pieces of the text operators: tables on shared storage, and texts as byte arrays inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir

# Bytes of text that the array code of one task works on at a time; its arrays take about 30 times as much.
SLICE_BYTES = 1 << 20
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one run, written below the cluster's shared checkpoint folder.

    A written table cuts the lineage: executors that are lost later cost only the steps after it.  ``drop``
    removes a table of this run as soon as no later step reads it.
    """

    _made: list[list[Scratch]] = []

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        for made in self._made:
            made.append(self)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        # The table replaces the shuffle files of its query; over a chain of steps they would add up to several times
        # the input.
        before = self.spark.conf.get(_CLEAN_UP, "false")
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    @classmethod
    @contextmanager
    def temporary(cls) -> Iterator[None]:
        """Remove all tables of the operators called inside at the end, when their results have been written."""
        cls._made.append([])
        try:
            yield
        finally:
            for scratch in cls._made.pop():
                scratch.drop()

    def drop(self, name: str = "") -> None:
        """Remove a table of this run, or all of them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_slices(batches, text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def whole_groups(batches, column: str) -> Iterator[pa.Table]:
    """Cut a sorted stream of batches so that rows with equal keys stay together."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        same = held and held[-1].column(column)[0].as_py() == keys[0] and last == 0
        if same or not held and last == 0:
            held.append(batch)
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
