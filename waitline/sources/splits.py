"""Keep per-task memory bounded regardless of table size.

Spark sizes tasks by compressed bytes. An RTT line takes about 10 bytes on disk and about 300
in a sort, so the default 128 MB split expands to several gigabytes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.sources.scratch import create_scratch_folder

# Each limit corresponds to about a million lines.
MAX_SPLIT_BYTES = 8 * 2**20
MAX_SHUFFLED_BYTES = 16 * 2**20
# About 0.5 GB when sorting lines with all their columns.
MAX_SPLIT_ROWS = 1_250_000

# Spark packs several small files into one split.
_FILES_PER_SPLIT = 5

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def count_splits(rows: DataFrame) -> int:
    """Estimate the number of input splits for the DataFrame's source files, at up to ``MAX_SPLIT_BYTES`` each."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    input_bytes = sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return math.ceil(
        input_bytes
        / min(
            _get_conf_bytes(rows.sparkSession, _MAX_PARTITION_BYTES_CONF),
            MAX_SPLIT_BYTES,
        )
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes and use at least one shuffle partition per input split of ``rows``.

    Smaller sizes already set on the session are kept, and the original config is restored on exit.
    """
    spark = rows.sparkSession
    limits = {
        _MAX_PARTITION_BYTES_CONF: MAX_SPLIT_BYTES,
        _ADVISORY_PARTITION_SIZE_CONF: MAX_SHUFFLED_BYTES,
    }
    overrides = {
        name: limit
        for name, limit in limits.items()
        if _get_conf_bytes(spark, name) > limit
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (num_splits := count_splits(rows)) > num_partitions:
        overrides[_INITIAL_PARTITIONS_CONF] = num_splits
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_splittable(rows: DataFrame) -> DataFrame:
    """Return the same rows, backed by files that :func:`small_tasks` can split.

    A Parquet row group is read by one task regardless of split size, and may hold ten million lines. If
    any split exceeds ``MAX_SPLIT_ROWS``, the rows are rewritten to small scratch files without a sort or shuffle.
    """
    spark = rows.sparkSession
    split_counts_df = (
        rows.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    with small_tasks(rows):
        if (split_counts_df.agg(F.max("count")).first()[0] or 0) <= MAX_SPLIT_ROWS:
            return rows
        path = f"{create_scratch_folder(spark)}/rows"
        rows.write.option(
            "maxRecordsPerFile", MAX_SPLIT_ROWS // _FILES_PER_SPLIT
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(conf_key)
    )
