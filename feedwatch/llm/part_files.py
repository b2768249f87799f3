"""Binary files that Spark tasks write to a shared folder.

A task may run twice: after a lost executor, or as a speculative copy. So each attempt writes a file
under a name of its own, and only the names that successful attempts return are listed and read.
Folders may be on any file system that Arrow opens (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


#: Tasks that a listing is dealt to at most.
TASKS = 20_000


def spread(listing: DataFrame) -> DataFrame:
    """Deal the rows of a listing of files evenly to tasks, one each while there are tasks. Without a given number,
    Spark would put the few names into one partition, and one task would read all files."""
    return listing.repartition(min(TASKS, max(1, listing.count())))


def create_part(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of this task attempt in ``folder``: its full path and the open stream."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)


def open_part(path: str) -> pa.NativeFile:
    """A file for reading at any place."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)
