"""Distributed numbering and running sums within ordered groups.

``Window.partitionBy(g).orderBy(o)`` puts each group in one task, so one large group (a long-lived run, a whole
split) would land on a single executor.  Here the rows are range-partitioned on (group, order) instead, so a
large group spreads over many partitions:

1. range-partition and sort by the group and order columns;
2. in each partition, number the rows and accumulate the sums of each group (Arrow, vectorized);
3. count and sum each (partition, group) pair, a table with about one row per partition and group;
4. a group that continues from earlier partitions gets those partitions' totals as an offset.  Only the first
   group of a partition can continue, so the offset table has at most one row per partition and is broadcast.

The result is exact and does not depend on how many partitions are used.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shuffle_partitions

PID = "_seq_pid"


def _key_arrays(batch: pa.RecordBatch, cols: list[str]) -> list[np.ndarray]:
    out = []
    for c in cols:
        arr = batch.column(batch.schema.get_field_index(c))
        out.append(np.asarray(arr.to_pylist(), dtype=object))
    return out


def _local_fn(group_cols, sum_cols, seq_col, prefix):
    def run(batches):
        last_key = None
        last_seq = -1
        last_vals = {c: (0.0, 0, 0) for c in sum_cols}
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            keys = _key_arrays(rb, group_cols)
            new = np.zeros(n, dtype=bool)
            new[0] = True
            for k in keys:
                if n > 1:
                    new[1:] |= k[1:] != k[:-1]
            first_key = tuple(k[0] for k in keys)
            continues = last_key is not None and first_key == last_key
            if continues:
                new[0] = False
            seg = np.cumsum(new)
            idx = np.arange(n)
            seg_first = np.maximum.accumulate(np.where(new, idx, 0))
            seq = idx - seg_first
            # rows of a continued first segment count on from the previous batch
            first_seg_rows = (seg == 0) if continues else np.zeros(n, dtype=bool)
            if continues:
                seq = np.where(first_seg_rows, idx + last_seq + 1, seq)
            arrays = [rb.column(i) for i in range(rb.num_columns)]
            names = list(rb.schema.names)
            names.append(seq_col)
            arrays.append(pa.array(seq.astype(np.int64)))
            new_vals = {}
            for c in sum_cols:
                col = rb.column(rb.schema.get_field_index(c))
                vals = col.to_numpy(zero_copy_only=False).astype(np.float64)
                valid = np.asarray(col.is_valid())
                isnan = valid & np.isnan(vals)
                clean = np.where(valid & ~isnan, vals, 0.0)
                s = _seg_cumsum(clean, seg)
                cnt = _seg_cumsum(valid.astype(np.int64), seg)
                nan = _seg_cumsum(isnan.astype(np.int64), seg)
                if continues:
                    cs, cc, cn = last_vals[c]
                    s = np.where(first_seg_rows, s + cs, s)
                    cnt = np.where(first_seg_rows, cnt + cc, cnt)
                    nan = np.where(first_seg_rows, nan + cn, nan)
                new_vals[c] = (float(s[-1]), int(cnt[-1]), int(nan[-1]))
                names += [f"{prefix}sum_{c}", f"{prefix}cnt_{c}", f"{prefix}nan_{c}"]
                arrays += [pa.array(s), pa.array(cnt), pa.array(nan)]
            last_key = tuple(k[-1] for k in keys)
            last_seq = int(seq[-1])
            last_vals = new_vals
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def _seg_cumsum(values: np.ndarray, seg: np.ndarray) -> np.ndarray:
    """Cumulative sum restarting at each segment, computed per segment so no error leaks across groups."""
    return pd.Series(values).groupby(seg, sort=False).cumsum().to_numpy()


def sequence_within(df: DataFrame, group_cols: list[str], order_cols: list, *, seq_col: str = "seq",
                    sum_cols: tuple = (), prefix: str = "run_", num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, ... within each group in ``order_cols`` order and keep running sums.

    ``order_cols`` should make a total order within a group (add a unique tie-breaker), otherwise tied rows
    are numbered in an arbitrary but valid order.  For each column ``c`` in ``sum_cols`` the output has
    ``{prefix}sum_c`` (sum of the non-null, non-NaN values so far), ``{prefix}cnt_c`` (non-null values so far)
    and ``{prefix}nan_c`` (NaN values so far), all including the current row.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in list(group_cols) + list(order_cols)]
    srt = df.repartitionByRange(n, *[k.asc_nulls_first() for k in keys])
    srt = srt.sortWithinPartitions(*[k.asc_nulls_first() for k in keys]).withColumn(PID, F.spark_partition_id())
    fields = list(srt.schema.fields) + [T.StructField(seq_col, T.LongType())]
    for c in sum_cols:
        fields += [T.StructField(f"{prefix}sum_{c}", T.DoubleType()),
                   T.StructField(f"{prefix}cnt_{c}", T.LongType()),
                   T.StructField(f"{prefix}nan_{c}", T.LongType())]
    local = srt.mapInArrow(_local_fn(list(group_cols), list(sum_cols), seq_col, prefix), T.StructType(fields))

    # Totals come from the numbered rows themselves, so both branches read the same range exchange (Spark
    # reuses it); two independent range exchanges could sample different bounds.
    last = F.max_by
    aggs = [F.count(F.lit(1)).alias("_off_n")]
    for c in sum_cols:
        aggs += [last(F.col(f"{prefix}sum_{c}"), F.col(seq_col)).alias(f"_off_sum_{c}"),
                 last(F.col(f"{prefix}cnt_{c}"), F.col(seq_col)).alias(f"_off_cnt_{c}"),
                 last(F.col(f"{prefix}nan_{c}"), F.col(seq_col)).alias(f"_off_nan_{c}")]
    totals = local.groupBy(PID, *group_cols).agg(*aggs)
    w = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    off_cols = [c for c in totals.columns if c.startswith("_off_")]
    offsets = totals.select(PID, *group_cols, *[F.sum(c).over(w).alias(c) for c in off_cols])
    offsets = offsets.where(F.col("_off_n").isNotNull() & (F.col("_off_n") > 0))
    renamed = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in offsets.columns])
    conds = [local[PID] == renamed[f"_o_{PID}"]]
    conds += [local[g].eqNullSafe(renamed[f"_o_{g}"]) for g in group_cols]
    # one row per partition at most: a partition's first group is the only one that can continue
    joined = local.join(F.broadcast(renamed), reduce(lambda a, b: a & b, conds), "left")
    out = joined.withColumn(seq_col, F.col(seq_col) + F.coalesce(F.col("_o__off_n"), F.lit(0)))
    for c in sum_cols:
        out = (out.withColumn(f"{prefix}sum_{c}", F.col(f"{prefix}sum_{c}")
                              + F.coalesce(F.col(f"_o__off_sum_{c}"), F.lit(0.0)))
               .withColumn(f"{prefix}cnt_{c}", F.col(f"{prefix}cnt_{c}")
                           + F.coalesce(F.col(f"_o__off_cnt_{c}"), F.lit(0)))
               .withColumn(f"{prefix}nan_{c}", F.col(f"{prefix}nan_{c}")
                           + F.coalesce(F.col(f"_o__off_nan_{c}"), F.lit(0))))
    return out.drop(PID, *renamed.columns)


def running_mean(prefix: str, c: str):
    """Running mean column from the sums of :func:`sequence_within`: NaN once a NaN was seen."""
    return (F.when(F.col(f"{prefix}nan_{c}") > 0, F.lit(float("nan")))
            .when(F.col(f"{prefix}cnt_{c}") > 0, F.col(f"{prefix}sum_{c}") / F.col(f"{prefix}cnt_{c}")))
