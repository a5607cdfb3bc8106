"""Helpers for starting streaming queries and replaying historical data through them."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitline.sources.inputs import get_input_path, read_input, read_input_stream
from waitline.sources.scratch import create_scratch_folder
from waitline.sources.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``write_batch`` may read a batch more than once, so aggregated batches are cached. Append-mode
    batches are cheaper to rescan.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.progress_path(checkpoint_name))
        .foreachBatch(write_batch if output_mode == "append" else write_cached_batch)
        .trigger(**trigger_options)
    )
    with _scoped_state_partitions(stream_df.sparkSession):
        return writer.start()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int = 3,
    arrival: str | None = None,
) -> DataFrame:
    """Replay an input table as a stream of roughly ``batches`` micro-batches, for backfills.

    Batches are ordered by the timestamp column ``arrival`` if given; otherwise the order is
    undefined. Without ``arrival``, a table with enough files is streamed in place. In all other
    cases its rows are copied unchanged to a staging directory.
    """
    input_df = read_input(spark, data_dir, table_name)
    source_path = get_input_path(data_dir, table_name)
    if arrival or _count_input_files(input_df) < max(batches, 2):
        source_path = f"{create_scratch_folder(spark)}/{table_name}"
        if arrival:
            _write_in_batches(input_df, source_path, arrival, batches)
        else:
            target_file_count = batches * spark.sparkContext.defaultParallelism
            input_df.write.option(
                "maxRecordsPerFile", math.ceil(input_df.count() / target_file_count)
            ).parquet(source_path)
    file_count = _count_input_files(
        spark.read.schema(input_df.schema).parquet(source_path)
    )
    return read_input_stream(
        spark, source_path, table_name, math.ceil(file_count / batches)
    )


@contextmanager
def _scoped_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to one per core, unless the session already configures them.

    A stream's state partition count is fixed when it first starts, and Spark's default of 200 suits
    neither a single machine nor a large cluster.
    """
    config_key = "spark.sql.shuffle.partitions"
    is_unset = spark.conf.get(config_key, None) is None
    if is_unset:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(config_key)


def _count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without transferring the file list from the JVM."""
    return len(df._jdf.inputFiles())


def _write_in_batches(
    df: DataFrame, output_path: str, arrival: str, batches: int
) -> None:
    """Write the rows in roughly equal batches, in ``arrival`` order.

    The writes are sequential because Spark's file source reads the oldest files first.
    """
    arrival_micros = F.unix_micros(F.col(arrival).cast("timestamp"))
    boundaries = df.select(arrival_micros.alias("time")).approxQuantile(
        "time", [i / batches for i in range(1, batches)], 0.01
    )
    for lower_bound, upper_bound in pairwise([-math.inf, *boundaries, math.inf]):
        df.filter(
            (arrival_micros > lower_bound) & (arrival_micros <= upper_bound)
        ).write.parquet(output_path, mode="append")
