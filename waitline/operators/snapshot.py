"""Line-level backlog growth and snapshots of each provider's last non-null values.

Lines are ordered by period, then specialty, with nulls last, and then by :func:`get_arrival_order`. A
snapshot therefore reflects individual lines rather than provider totals; see
:mod:`waitline.operators.risk` for scores based on totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitline.functions.months import month_index
from waitline.functions.numbers import growth_percent
from waitline.operators.partitioning import estimate_num_partitions
from waitline.schemas import COUNT_COLUMNS, SERVICE_KEYS
from waitline.sources.scratch import materialize
from waitline.sources.splits import small_tasks

SNAPSHOT_COLUMNS = (
    "provider_name",
    "specialty_code",
    "period_date",
    *COUNT_COLUMNS,
    "pct_within_18wk",
)

_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 2**16
_PROVIDER_SLOTS = 2**18
_MAX_MONTH_SENTINEL = 2**31 - 1


def get_arrival_order(lines: DataFrame) -> list[str]:
    """Return the SQL sort expressions (ascending, nulls first) for a service's lines within one period.

    Lines from extract files sort by file name and position, regardless of load time, followed by lines
    with a ``row_id``. Tables with neither ``record_no`` nor ``row_id`` sort by stage, file and counts, nulls last.
    """
    available_columns = set(lines.columns)
    if "record_no" in available_columns:
        return [
            name
            for name in ("row_id", "source_file", "record_no")
            if name in available_columns
        ]
    if "row_id" in available_columns:
        return ["row_id"]
    fallback_columns = (
        name
        for name in ("rtt_part", "source_file", *COUNT_COLUMNS)
        if name in available_columns
    )
    return [
        sort_expr
        for name in fallback_columns
        for sort_expr in (f"{name} IS NULL", name)
    ]


def with_backlog_growth(lines: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add ``backlog_mom_pct``, the growth since the previous line of the same provider and specialty.

    A single service may account for a large share of all lines. To avoid a skewed window, the arrival
    order is split into ``blocks`` ranges, a number that by default scales with the input. The lag is
    computed within each period and block; only the first line of each goes through a second window
    to look up the last total of the previous block.
    """
    order = get_arrival_order(lines)
    blocks = blocks or min(
        _BLOCKS_PER_PARTITION * estimate_num_partitions(lines), _MAX_BLOCKS
    )
    block_window = Window.partitionBy(
        *SERVICE_KEYS, "period_date", "arrival_block"
    ).orderBy(*map(F.expr, order))
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_lines = _add_arrival_block(lines, order, blocks).withColumns(
        {
            "opens_block": F.lag("arrival_block").over(block_window).isNull(),
            "previous_total": F.lag("total_waiting").over(block_window),
            "closing_total": F.last("total_waiting").over(full_block_window),
        }
    )
    first_lines = block_lines.filter("opens_block").withColumn(
        "previous_total",
        F.lag("closing_total").over(_service_window(["arrival_block"])),
    )
    with_previous_total = block_lines.filter("NOT opens_block").unionByName(first_lines)
    return with_previous_total.select(
        *lines.columns, _compute_backlog_growth(F.col("previous_total"))
    )


def get_last_non_null_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the last non-null value of each column per provider. Values may come from different lines."""
    leading_sort_exprs = [
        f"{name} IS NULL, {name}"
        for name in ("period_date", "specialty_code")
        if name in lines.columns
    ]
    return (
        lines.filter("provider_code IS NOT NULL")
        .select(
            "provider_code",
            *columns,
            _to_struct_key([*leading_sort_exprs, *get_arrival_order(lines)]).alias(
                "position"
            ),
        )
        .groupBy("provider_code")
        .agg(
            *(
                F.expr(f"max_by({c}, if({c} IS NULL, NULL, position)) AS {c}")
                for c in columns
            )
        )
    )


def latest_snapshot(
    processed: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Return :func:`get_last_non_null_values` for ``columns`` and ``backlog_mom_pct`` from processed lines.

    Only two lines per service and null pattern are needed: the last, and its predecessor to compute
    growth. Spark applies this limit before the shuffle, but it requires a sort and removes few lines
    when a split covers few months. Run stored tables through :func:`prefilter_snapshot_lines` first.
    """
    order = get_arrival_order(processed)
    recency_window = Window.partitionBy(*SERVICE_KEYS, _null_bitmask(columns)).orderBy(
        F.desc_nulls_first("period_date"),
        *(F.expr(sort_expr).desc() for sort_expr in order),
    )
    latest_lines = processed.withColumn(
        "age", F.row_number().over(recency_window)
    ).filter("age <= 2")
    with_growth = latest_lines.withColumn(
        "backlog_mom_pct",
        _compute_backlog_growth(F.lag("total_waiting").over(_service_window(order))),
    )
    return get_last_non_null_values(with_growth, [*columns, "backlog_mom_pct"])


def prefilter_snapshot_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a small subset of lines with the same :func:`latest_snapshot`, without sorting or shuffling full rows.

    Providers are hashed into a fixed number of slots, so the candidate month bitmasks can be broadcast
    at any provider count. Slot or month bit collisions only cause false positives, retaining extra lines.
    """
    slot = F.pmod(F.xxhash64("provider_code"), F.lit(_PROVIDER_SLOTS))
    month = F.coalesce(month_index("period_date"), F.lit(_MAX_MONTH_SENTINEL))
    by_slot = _find_candidate_months(lines, columns, month).groupBy(slot.alias("slot"))
    with small_tasks(lines):
        slot_bitmasks = materialize(by_slot.agg(F.bit_or("months").alias("months")))
    is_candidate = (slot_bitmasks["slot"] == slot) & (
        F.bit_get(slot_bitmasks["months"], F.pmod(month, F.lit(64))) == 1
    )
    return lines.join(F.broadcast(slot_bitmasks), is_candidate, "left_semi")


def _find_candidate_months(
    lines: DataFrame, columns: Sequence[str], month: Column
) -> DataFrame:
    """Return a ``months`` bitmask (modulo 64) per provider, covering each column's last value and each service's last two lines.

    After a null or zero total, the last non-null growth may be older, so all of that provider's months are included.
    """
    service_rank = F.row_number().over(
        Window.partitionBy(*SERVICE_KEYS).orderBy(F.desc("month"))
    )
    null_pattern_rank = F.row_number().over(
        Window.partitionBy(*SERVICE_KEYS, "nulls", "no_total").orderBy(F.desc("month"))
    )
    is_total_null_or_zero = F.expr("nvl(total_waiting, 0) = 0 AS no_total")
    last_month_exprs = (
        f"max(if(bit_get(nulls, {bit}) = 0, month, NULL))"
        for bit in range(len(columns))
    )
    bitmask_exprs = [
        "bit_or(if(no_total, -1L, if(age <= 2, shiftleft(1L, pmod(month, 64)), 0L)))",
        *(
            f"nvl(shiftleft(1L, pmod({last_month}, 64)), 0L)"
            for last_month in last_month_exprs
        ),
    ]
    return (
        lines.select(
            *SERVICE_KEYS,
            month.alias("month"),
            _null_bitmask(columns).alias("nulls"),
            is_total_null_or_zero,
        )
        .withColumn("age", null_pattern_rank)
        .filter("age <= 2")
        .withColumn("age", service_rank)
        .groupBy("provider_code")
        .agg(F.expr(" | ".join(bitmask_exprs)).alias("months"))
    )


def _null_bitmask(columns: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(
            f"if({name} IS NULL, {2**bit}L, 0)" for bit, name in enumerate(columns)
        )
    )


def _add_arrival_block(
    lines: DataFrame, order: Sequence[str], blocks: int
) -> DataFrame:
    """Add ``arrival_block`` using hash-sampled range boundaries, so blocks are roughly even for any ID distribution."""
    sort_key = _to_struct_key(order)
    sampled_keys = lines.select(sort_key.alias("cut")).filter(
        F.hash("cut") % estimate_num_partitions(lines) == 0
    )
    boundary_keys = sampled_keys.orderBy(F.xxhash64("cut"), "cut").limit(blocks - 1)
    boundaries = materialize(
        boundary_keys.agg(F.sort_array(F.collect_list("cut")))
    ).scalar()
    block_index = F.col("arrival_block")
    block_lines = lines.withColumn("arrival_block", F.lit(0))
    for step in (2**power for power in reversed(range((blocks - 1).bit_length()))):
        reaches_boundary = F.get(boundaries, block_index + step - 1) <= sort_key
        block_lines = block_lines.withColumn(
            "arrival_block",
            F.when(reaches_boundary, block_index + step).otherwise(block_index),
        )
    return block_lines


def _to_struct_key(sort_exprs: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(sort_exprs)})")


def _service_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*SERVICE_KEYS).orderBy(
        F.asc_nulls_last("period_date"), *map(F.expr, order)
    )


def _compute_backlog_growth(previous_total: Column) -> Column:
    has_service = F.expr("provider_code IS NOT NULL AND specialty_code IS NOT NULL")
    return F.when(has_service, growth_percent("total_waiting", previous_total)).alias(
        "backlog_mom_pct"
    )
