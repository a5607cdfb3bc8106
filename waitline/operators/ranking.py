"""Distributed percentile ranks and running totals for groups too large for one task.

A window over all providers, or over all providers in a month, sorts them in a single task.
These operators range-partition the data, process each range in parallel, and add an offset for
the preceding ranges from a small table of per-range totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.numbers import nan_as_null
from waitline.operators.partitioning import broadcast_if_small, compute_salt
from waitline.sources.scratch import materialize

# A bucket's width is about 1/64 of its values' magnitude, so all doubles fit in under 100,000 buckets.
_BUCKETS_PER_LOG_UNIT = 64

_SEARCH_STEPS = 8
_SKETCH_ACCURACY = 500


def add_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's exact percentile rank within the groups defined by the ``within`` columns.

    The percentile is the ascending rank, averaged over ties, divided by the number of non-null
    values: 1, 2, 2, 5 give 0.25, 0.625, 0.625, 1. ``keys`` and ``within`` must be non-null and
    together form a unique key. ``df`` is read more than once, so materialize it if it is expensive.

    Only distinct values are sorted. Ties are salted so that a very frequent value, such as zero
    growth, does not cause skew when the ranks are joined back.
    """
    row_keys = [*keys, *within]
    group_keys = [*within, "measure"]
    values = df.select(
        *row_keys,
        compute_salt(*keys).alias("salt"),
        F.posexplode(F.array(*map(nan_as_null, measures.values()))).alias(
            "measure", "value"
        ),
    ).filter("value IS NOT NULL")
    # Force a sort-merge join: both sides grow with the input, and Spark underestimates their size after an explode.
    ranked = values.join(
        _compute_value_percentiles(values, group_keys).hint("merge"),
        [*group_keys, "value", "salt"],
    )
    pivoted = ranked.groupBy(*row_keys).agg(
        *(
            F.expr(f"max(if(measure = {index}, percentile, NULL))").alias(name)
            for index, name in enumerate(measures)
        )
    )
    return df.join(pivoted, row_keys, "left")


def add_approx_percentiles(
    df: DataFrame, measures: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Approximate :func:`add_percentiles` to within 0.005, without sorting or shuffling the rows.

    A mergeable quantile sketch gives 255 cut points per group and measure, and each row is
    assigned to a bin by binary search. The result is monotonic: equal values get equal
    percentiles, and a greater value never gets a smaller one.
    """
    num_bins = 2**_SEARCH_STEPS
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )

    def expand_per_measure(name_template: str, sql_template: str) -> dict[str, Column]:
        """Build one column per measure, substituting the measure's name for each @ in the templates."""
        return {
            name_template.replace("@", name): F.expr(sql_template.replace("@", name))
            for name in measures
        }

    df = df.withColumns({name: nan_as_null(value) for name, value in measures.items()})
    sketches = (
        df.groupBy(*within)
        .agg(
            *(
                F.percentile_approx(name, quantiles, _SKETCH_ACCURACY).alias(
                    f"{name}_cuts"
                )
                for name in measures
            ),
            *(F.count(name).alias(f"{name}_size") for name in measures),
        )
        .withColumns(
            expand_per_measure(
                "@_first_equal",
                "transform(@_cuts, cut -> array_position(@_cuts, cut) - 1)",
            )
        )
    )
    binned = df.join(broadcast_if_small(sketches, max_rows=1_000), list(within))
    binned = binned.withColumns(expand_per_measure("@_slot", "0"))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        search_sql = (
            f"if(get(@_cuts, @_slot | {step - 1}) <= @, @_slot | {step}, @_slot)"
        )
        binned = binned.withColumns(expand_per_measure("@_slot", search_sql))

    # A value that ties with several consecutive cut points is ranked at their midpoint.
    first_bin_sql = (
        "if(get(@_cuts, @_slot - 1) = @, get(@_first_equal, @_slot - 1), @_slot)"
    )
    estimate_sql = (
        f"least(({first_bin_sql} + @_slot + 1D) / {2 * num_bins} + 0.5D / @_size, 1)"
    )
    return binned.withColumns(
        expand_per_measure("@", f"if(@ IS NULL, NULL, {estimate_sql})")
    ).select(*df.columns)


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum for each of ``totals``, and its group total as ``<name>_overall``.

    The ``within`` columns must be non-null, and ``order`` must be unique within each group. Spark
    samples the data to choose range boundaries, so partitions are balanced for any distribution.
    The partitioned data is checkpointed because a recomputation could draw a different sample.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(*within, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(f"{name}_before") + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(
            _compute_range_offsets(partitioned, within, totals), [*within, "range"]
        )
        .withColumns(sums)
        .drop("range", *(f"{name}_before" for name in totals))
    )


def _compute_value_percentiles(
    values: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the ``percentile`` of each distinct ``value`` and ``salt`` within each group."""
    bucketed = values.withColumn(
        "range",
        F.expr(f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"),
    )
    bucket_window = Window.partitionBy(*group_keys, "range").orderBy("value")
    value_counts = bucketed.groupBy(*group_keys, "range", "value", "salt").count()
    return (
        value_counts.withColumn("up_to", F.sum("count").over(bucket_window))
        .withColumn("ties", F.sum("count").over(bucket_window.rangeBetween(0, 0)))
        .join(
            _compute_range_offsets(bucketed, group_keys, {"values": F.lit(1)}),
            [*group_keys, "range"],
        )
        .selectExpr(
            *group_keys,
            "value",
            "salt",
            "(values_before + up_to - (ties - 1) / 2) / values_overall AS percentile",
        )
    )


def _compute_range_offsets(
    df: DataFrame, within: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """For each ``range``, sum each total over the preceding ranges (``_before``) and all ranges (``_overall``).

    The shuffle hash hint lets the subsequent join reuse the rows' partitioning by ``range``.
    """
    by_group = Window.partitionBy(*within)
    range_totals = df.groupBy(*within, "range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    return range_totals.select(
        *within,
        "range",
        *(
            (F.sum(name).over(by_group.orderBy("range")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in totals
        ),
        *(F.sum(name).over(by_group).alias(f"{name}_overall") for name in totals),
    ).hint("shuffle_hash")
