"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from waitline.sources.storage import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes: the session's ``spark.checkpoint.dir``.

    It may be unset only in local mode, where a temporary folder is used instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="waitline-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return _register_exit_cleanup(
        spark, f"{get_shared_folder(spark)}/waitline-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread wrote with :func:`stage_to_parquet` inside the block."""
    folder = create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def stage_to_parquet(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Write the DataFrame to Parquet in a scratch folder and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Upstream shuffle
    files are never reused, so Spark is configured to clean them up immediately, and to optimize
    skewed joins even if that adds a shuffle. Set ``bulky`` for rows of up to megabytes each: this
    writes small row groups, since a reader decodes thousands of rows from a group at once.
    """
    return _write_and_read_back(df, _new_table_path(df.sparkSession), bulky)


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_fn``, then delete the intermediate tables it staged."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_fn(), path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is reused several times or in an iterative plan."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str, bulky: bool = False) -> DataFrame:
    spark = df.sparkSession
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF), _temporarily_enable(
        spark, _FORCE_SKEW_JOIN_CONF
    ):
        df.write.options(**(_SMALL_ROW_GROUP_OPTIONS if bulky else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _register_exit_cleanup(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original_value)
