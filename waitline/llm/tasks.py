"""Helpers for processing Arrow batches in Python while materializing only a few rows at a time as Python objects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitline.session import ship_package

_CONVERSION_BATCH_ROWS = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024
_VARIABLE_SIZE_TYPES = (str, bytes, list, np.ndarray)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless the session already sets one.

    Spark's default lets a batch of texts grow to 64 MB, and each task holds several copies of it.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def text_or_empty(column: str) -> Column:
    """Sanitize a text column for Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def bytes_or_empty(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def collect_bounded_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows for model fitting, sampled deterministically by the hash of ``doc_id``.

    Rows are downsampled first; otherwise every partition would send up to ``max_rows`` rows.
    """
    sample_modulus = max(1, df.count() // (2 * max_rows))
    id_hash = F.xxhash64("doc_id")
    return (
        df.where(id_hash % sample_modulus == 0)
        .orderBy(id_hash, *df.columns)
        .take(max_rows)
    )


def values_of(column: pa.Array) -> Iterator[Any]:
    """Yield the values of an Arrow column as Python objects."""
    for start in range(0, len(column), _CONVERSION_BATCH_ROWS):
        yield from column.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator that yields tuples of the given schema."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batch_by_size(
            transform(iter_rows(batches)), _estimate_row_size, _BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Iterator[Iterator[tuple]]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_rows`, but pass the generator whole groups of rows, with the key columns dropped.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most groups are small.
    """
    value_cols = [name for name in df.columns if name not in keys]
    partitioned_df = (
        df.select(*keys, *value_cols).repartition(*keys).sortWithinPartitions(*keys)
    )

    def transform_groups(partition: Iterator[tuple]) -> Iterable[tuple]:
        groups = groupby(partition, key=lambda row: row[: len(keys)])
        return transform((row[len(keys) :] for row in group) for _, group in groups)

    return map_rows(partitioned_df, transform_groups, schema)


def _estimate_row_size(row: tuple) -> int:
    return 128 + sum(
        len(value) for value in row if isinstance(value, _VARIABLE_SIZE_TYPES)
    )
