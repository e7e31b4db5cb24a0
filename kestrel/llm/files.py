"""Files that Python tasks write to and read from the shared folder."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder URI and the folder's path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_name(kind: str, partition: int, suffix: str) -> str:
    """A file name that no other attempt of the same task uses.

    A task that runs again after a lost executor writes new files; only those listed by the
    attempt that Spark accepted are ever read.
    """
    return f"{kind}-{partition:05d}-{uuid.uuid4().hex[:16]}.{suffix}"


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
