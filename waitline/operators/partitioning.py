"""Helpers for repartitioning, broadcast joins and salting skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.sources.scratch import materialize, stage_to_parquet
from waitline.sources.splits import count_splits

# Assumes narrow rows, such as a code and a few numbers, which take tens of megabytes in memory at this limit.
MAX_BROADCAST_ROWS = 500_000

_NUM_SALTS = 32


def compute_salt(*columns: str) -> Column:
    """Return a hash-based salt for distributing a hot key's rows. It is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the largest of the input split count, the default parallelism and the shuffle partition setting."""
    spark, splits = df.sparkSession, count_splits(df)
    return max(
        splits,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small but compute-heavy DataFrame into :func:`estimate_num_partitions` partitions.

    Adaptive query execution (AQE) sizes tasks by bytes and would coalesce the data into a few
    partitions. An explicit partition count prevents that.
    """
    return df.repartition(estimate_num_partitions(df), *keys)


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize an aggregate of a large table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side
    of the join before runtime statistics are available. Above ``max_rows`` the join is a regular
    shuffle join, in which AQE splits skewed partitions.
    """
    summary_df = materialize(summary_df)
    return F.broadcast(summary_df) if summary_df.count() <= max_rows else summary_df


def join_skewed_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its own per-key aggregate when the join key may be skewed.

    Spark would run the final aggregation and the join in one stage, which prevents it from splitting
    a skewed partition across tasks. Staging the aggregate first enables AQE's skew join handling.
    """
    return df.join(stage_to_parquet(summary_df), key, how)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, scatter_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that grows with the data to a DataFrame whose join key may be skewed.

    Broadcasts the lookup table if it is small enough, and otherwise uses :func:`salted_left_join`.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_left_join(df, lookup_df, key, scatter_by)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, scatter_by: Sequence[str]
) -> DataFrame:
    """Left-join on a key salted by the ``scatter_by`` columns, replicating the lookup table once per salt value."""
    salted_df = df.withColumn("salt", compute_salt(*scatter_by))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")
