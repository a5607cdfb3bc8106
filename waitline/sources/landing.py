"""Read extract files from the landing folder.

Most files are read whole, as rows of ``file_path``, ``modified_at``, ``byte_count`` and ``content``.
Large files are read line by line instead, split across tasks according to their size.

Millions of small files are slow to list and open, so the landing path may also point to an
archive: a Parquet table with the same columns except ``byte_count``, at a path ending in ``.parquet``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from waitline.schemas import INPUT_SCHEMAS
from waitline.sources.inputs import create_file_stream_reader
from waitline.sources.scratch import create_scratch_folder
from waitline.sources.storage import exists, resolve_hadoop_path

LARGE_FILE_BYTES = 64 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def is_archive(landing_path: str) -> bool:
    """Return whether the path is an archive table rather than a folder of individual files."""
    return str(landing_path).rstrip("/").endswith(".parquet")


def is_read_whole() -> Column:
    """Return a predicate on ``byte_count`` matching the files that :func:`read_whole_files` reads from a folder."""
    return F.col("byte_count").between(1, LARGE_FILE_BYTES)


def read_whole_files(
    spark: SparkSession, landing_path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read all files in an archive, or a folder's non-empty files of up to ``LARGE_FILE_BYTES``.

    If ``file_names`` (paths relative to the folder) is given, only those files are listed and read.
    """
    if not is_archive(landing_path):
        return _scan_folder(spark.read, spark, str(landing_path), file_names).filter(
            is_read_whole()
        )
    files_df = add_byte_count(
        spark.read.schema(INPUT_SCHEMAS["extract_files"]).parquet(
            _require_exists(spark, str(landing_path))
        )
    )
    return (
        files_df
        if file_names is None
        else files_df.filter(F.col("file_path").isin(list(file_names)))
    )


def add_byte_count(files_df: DataFrame) -> DataFrame:
    """Add a ``byte_count`` column to the rows of an archive."""
    return files_df.withColumn("byte_count", F.length("content").cast("long"))


def read_file_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an archive's rows, or the metadata of a folder's non-empty files, oldest first."""
    reader = create_file_stream_reader(spark, files_per_batch)
    if is_archive(landing_path):
        return reader.schema(INPUT_SCHEMAS["extract_files"]).parquet(
            _require_exists(spark, str(landing_path))
        )
    return _scan_folder(reader, spark, str(landing_path)).drop("content")


def list_files(
    spark: SparkSession, landing_path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``file_path``, ``modified_at`` and ``byte_count`` of all files, or only of ``file_names``."""
    landing_path = str(landing_path)
    if is_archive(landing_path):
        return read_whole_files(spark, landing_path, file_names).drop("content")
    # Spark lists zero-byte files but omits them from scans, so use its file listing, which stays in the JVM.
    scanned_df = _scan_folder(spark.read, spark, landing_path, file_names).drop(
        "content"
    )
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scanned_df._jdf.inputFiles()
    )
    urls_ds = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_df = DataFrame(urls_ds.toDF(), spark).select(
        _to_relative_path(spark, landing_path, _url_decode("value"))
    )
    return listed_df.join(scanned_df, "file_path", "left").fillna({"byte_count": 0})


def read_large_file_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read large files as one row per ``line``, with its ``file_path`` and ``byte_count``.

    If ``file_names`` is given, only those files are considered. Sorting by ``split_start`` and then
    ``position`` gives a file's line order. Carriage returns and invalid UTF-8 bytes are preserved.
    Smaller files are pruned by their size metadata without being read.
    """
    lines_df = spark.read.text(
        _build_escaped_paths(spark, str(folder), file_names),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    return lines_df.filter(F.col("_metadata.file_size") > LARGE_FILE_BYTES).select(
        _to_relative_path(spark, str(folder), _url_decode("_metadata.file_path")),
        F.col("_metadata.file_size").alias("byte_count"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this file even when given its explicit path."""
    return name.rpartition("/")[2].startswith(("_", ".")) or name.endswith("._COPYING_")


def stage_readable_copy(spark: SparkSession, path: str) -> str:
    """Copy the file to a new scratch folder under a non-hidden name, and return that folder."""
    folder = create_scratch_folder(spark)
    source = resolve_hadoop_path(spark, path)
    target = resolve_hadoop_path(spark, f"{folder}/copy")
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, *target, False, spark._jsc.hadoopConfiguration()
    )
    return folder


def _scan_folder(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    files_df = reader.load(
        _build_escaped_paths(spark, folder, file_names),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    return files_df.select(
        _to_relative_path(spark, folder, F.col("path")),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("byte_count"),
        "content",
    )


def _build_escaped_paths(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None
) -> str | list[str]:
    if file_names is None:
        return _require_exists(spark, folder)
    return [f"{folder}/{_GLOB_CHARACTER.sub(r'\\\g<0>', name)}" for name in file_names]


def _require_exists(spark: SparkSession, landing_path: str) -> str:
    if not exists(spark, landing_path):
        raise FileNotFoundError(f"The landing folder {landing_path} does not exist.")
    return landing_path


def _url_decode(url_column: str) -> Column:
    return F.expr(f"url_decode(replace({url_column}, '+', '%2B'))")


def _to_relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    path_without_host = F.regexp_replace(path, r"\A[\w+.-]+:(//[^/]*)?", "")
    return F.substr(path_without_host, F.lit(len(prefix) + 1)).alias("file_path")
