"""Binary files that Spark tasks write to and read from a shared folder.

Every file gets a name of its own, so a task that is started again never overwrites or continues the file
of a lost attempt.  The rows that a task returns name its finished files; once those rows are stored, they
are the only reference to the files, and leftovers of lost attempts are ignored.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


@contextmanager
def new_file(folder: str, suffix: str):
    """Yield ``(uri, stream)`` of a new file in ``folder`` (a plain path or a URI that pyarrow can open)."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(os.path.join(path, name)) as stream:
        yield os.path.join(folder, name), stream


def open_file(uri: str):
    """Open a file for random access."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def open_stream(uri: str):
    """Open a file for reading from start to end."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(path)


def one_file_per_task(manifest: DataFrame, order: str) -> DataFrame:
    """Deal the rows of a stored list of files over as many tasks as there are files."""
    return manifest.repartitionByRange(max(1, manifest.count()), order)
