"""Write decoded RGB images back to a folder as PNG files, one file per row, from the executors."""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import local_path
from . import png
from .arrow_util import list_values

WRITTEN_SCHEMA = T.StructType([
    T.StructField("rel_path", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


def open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; ``file:`` URIs and plain paths are local."""
    path = local_path(root)
    if "://" in path:
        return fs.FileSystem.from_uri(path.rstrip("/"))
    return fs.LocalFileSystem(), path.rstrip("/")


def _writer(root: str):
    def run(batches):
        store, base = open_folder(root)
        for rb in batches:
            rel = rb.column("rel_path").to_pylist()
            px = list_values(rb.column("pixels"), dtype="int64")
            sizes = []
            for r, h, w, p in zip(rel, rb.column("height").to_pylist(), rb.column("width").to_pylist(), px):
                data = png.encode_rgb(h, w, p)
                target = f"{base}/{r}"
                store.create_dir(posixpath.dirname(target), recursive=True)
                # written under a name of its own, then moved, so a retried task never leaves a torn file
                part = f"{target}.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(data)
                store.move(part, target)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([pa.array(rel, pa.string()), pa.array(sizes, pa.int64())],
                                             names=["rel_path", "bytes"])
    return run


def read_files(files: DataFrame, root: str) -> DataFrame:
    """The ``content`` of each file (rel_path) under ``root``, read by the executors."""
    def run(batches):
        store, base = open_folder(root)
        for rb in batches:
            for start in range(0, rb.num_rows, 256):
                rel = rb.column("rel_path").slice(start, 256)
                content = []
                for r in rel.to_pylist():
                    with store.open_input_stream(f"{base}/{r}") as file:
                        content.append(file.read())
                yield pa.RecordBatch.from_arrays([rel, pa.array(content, pa.binary())], ["rel_path", "content"])

    return files.select("rel_path").mapInArrow(run, "rel_path string, content binary")


def write_png_files(images: DataFrame, root: str) -> DataFrame:
    """Encode each row (rel_path, height, width, pixels) as an 8-bit RGB PNG at ``root/rel_path``.

    Returns a lazy DataFrame of (rel_path, bytes); the files are written when it is evaluated.  Writing is
    idempotent per file, so a re-run task rewrites the same bytes.  ``root`` must be a folder that every executor
    can write: on a shared mount, or in a store that ``pyarrow.fs`` knows by its URI.
    """
    return images.select("rel_path", "height", "width", "pixels").mapInArrow(_writer(root), WRITTEN_SCHEMA)
