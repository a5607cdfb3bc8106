"""Helpers for reading and writing files on shared storage from Spark tasks, tolerant of executor loss."""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from waitline.sources.storage import resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its qualified path. Raise ``FileExistsError`` if it is not empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(output_dir))
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{output_dir} is not empty.")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, output_dir)


def make_attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition ID and file index.

    Writers return the names as rows. Spark commits the rows of only one attempt per task, so a
    manifest built from them never references a partial file left by a lost executor.
    """
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file for writing. Safe to call inside a task."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading. Safe to call inside a task."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, compression=None)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path.

    Hadoop leaves paths unescaped and uses the ``s3a`` scheme, while Arrow requires an escaped URI and ``s3``.
    """
    normalized_uri = (
        f"file:{uri}" if uri.startswith("/") else re.sub("^s3a:", "s3:", uri)
    )
    return pyarrow.fs.FileSystem.from_uri(quote(normalized_uri, safe="/:@"))
