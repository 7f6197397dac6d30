"""Small Arrow helpers for ``mapInArrow`` tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


IMAGES = 256  # decoded at a time


def few_rows(batches, rows: int = IMAGES):
    """The batches in slices of at most ``rows`` rows, so that a task's memory does not grow with its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_array(values: list, value_type=pa.int32()) -> pa.Array:
    """Build a list array from per-row NumPy arrays (None for a null row) without per-element Python work."""
    n = len(values)
    lengths = np.fromiter((0 if v is None else len(v) for v in values), dtype=np.int64, count=n)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    present = [v for v in values if v is not None and len(v)]
    np_type = value_type.to_pandas_dtype()
    flat = np.concatenate([np.asarray(v, dtype=np_type) for v in present]) if present else np.zeros(0, np_type)
    mask = np.fromiter((v is None for v in values), dtype=bool, count=n)
    if offsets[-1] < 2**31 - 1:
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat, value_type),
                                        mask=pa.array(mask) if mask.any() else None)
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat, value_type),
                                         mask=pa.array(mask) if mask.any() else None).cast(pa.list_(value_type))


def list_values(col: pa.Array, dtype=np.int64) -> list:
    """Per-row NumPy views of a list column (None for null rows); of a slice, only its own values are converted."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if n == 0:
        return []
    offsets = np.asarray(col.offsets)
    flat = col.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
    offsets = offsets - offsets[0]
    if flat.dtype != dtype:
        flat = flat.astype(dtype)
    valid = np.asarray(col.is_valid())
    out = []
    for i in range(n):
        out.append(flat[offsets[i]:offsets[i + 1]] if valid[i] else None)
    return out


def replace_columns(batch: pa.RecordBatch, drop: tuple, add: dict, schema: pa.Schema | None = None) -> pa.RecordBatch:
    """Drop some columns of a batch and append new ones, keeping the other columns untouched."""
    names = [n for n in batch.schema.names if n not in drop]
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
    for k, v in add.items():
        names.append(k)
        arrays.append(v)
    rb = pa.RecordBatch.from_arrays(arrays, names=names)
    if schema is not None:
        rb = rb.select(schema.names).cast(schema) if hasattr(rb, "select") else rb
    return rb
