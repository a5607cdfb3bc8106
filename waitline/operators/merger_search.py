"""Detect unrecorded mergers, where one provider stops reporting as another's waiting list steps up."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.numbers import approx_median, try_sum_columns
from waitline.operators.directory import join_directory_as_of
from waitline.operators.patterns import MAD_IN_SIGMAS
from waitline.operators.rollups import max_subquery
from waitline.schemas import SERVICE_KEYS
from waitline.sources.scratch import materialize

# A level is the median of this many reports, so a single duplicated or partial return is ignored.
_REPORTS_PER_LEVEL = 3
_MIN_NOISE = 0.005
# Log-scale buckets compare sizes to within about one percent.
_SIZE_BUCKETS_PER_LOG_UNIT = 50

# Evidence weights. Even without noise, a waiting list changes by a few percent when it is transferred.
_TRANSFER_NOISE = 0.05
_SIGNIFICANT_STEP_Z = 8.0
_SAME_REGION_WEIGHT = 1.0
_SHARED_AREA_ODDS = 4.0
_OVERLAP_FACTOR = 0.2
_NARROW_STEP_FACTOR = 0.02
_NO_MERGER_EVIDENCE = 0.3


def detect_unrecorded_mergers(
    services: DataFrame,
    mergers: DataFrame,
    directory: DataFrame,
    catchments: DataFrame | None = None,
    min_silent_months: int = 3,
    max_overlap_months: int = 3,
    min_step_z: float = 4.0,
    size_tolerance: float = 1.5,
    min_confidence: float = 0.4,
) -> DataFrame:
    """Return each provider that stopped reporting without a merger record, with its most likely successor, if any.

    ``services`` holds ``total_waiting`` per provider, specialty and month.

    A candidate successor shows a sustained step increase that no recorded merger explains, within a factor
    of ``size_tolerance`` of the closed provider's waiting list. The step follows the last return, or occurs
    up to ``max_overlap_months`` earlier, because retired codes often keep reporting for a short time.

    Every candidate step is scored by how well its size matches, given both providers' typical noise.
    The score increases with the step's z-score, a shared region and each shared catchment area. It
    decreases if reporting overlaps, or if most of the successor's specialties do not show the step.
    ``confidence`` is the top candidate's share of the total evidence, including that for a closure with
    no merger. The ``verdict`` is ``likely_merger`` at or above ``min_confidence``, unless the step matches
    another closure better; otherwise it is ``doubtful``, or ``no_candidate`` if no step matches.
    """
    levels = materialize(_compute_levels(services))
    known_mergers = mergers.filter("old_code <> successor_code")
    closures = _find_closures(
        levels, known_mergers, min_silent_months, max_overlap_months
    )
    steps = _find_unexplained_steps(levels, known_mergers).filter(
        F.col("step_z") >= min_step_z
    )
    # A provider that is about to stop reporting cannot be a successor. This also prevents self-matches.
    steps = steps.join(closures, ["provider_code", "month"], "left_anti")
    scoped_events = (
        _explode_scopes(join_directory_as_of(df, directory), catchments)
        for df in (closures, steps)
    )
    candidates = _score_step_buckets(*scoped_events, math.log(size_tolerance))
    step_window = Window.partitionBy("successor_code", "month").orderBy(
        F.desc("evidence"), "old_code"
    )
    is_likely = (F.row_number().over(step_window) == 1) & (
        F.col("confidence") >= min_confidence
    )
    best_matches = _select_best_per_closure(candidates).withColumn(
        "verdict", F.when(is_likely, "likely_merger").otherwise("doubtful")
    )
    return (
        closures.filter("month = last_month")
        .selectExpr("provider_code AS old_code", "month AS last_reported_month")
        .join(best_matches, "old_code", "left")
        .selectExpr(
            "old_code",
            "last_reported_month",
            "nvl(verdict, 'no_candidate') AS verdict",
            "successor_code",
            "add_months(month, 1) AS effective_date",
            "try_cast(rint(vanished) AS BIGINT) AS vanished_waiting",
            "try_cast(rint(step) AS BIGINT) AS successor_step",
            "step / vanished AS size_ratio",
            "step_z",
            "same_region",
            "confidence",
        )
    )


def _compute_levels(services: DataFrame) -> DataFrame:
    """Compute each report's trailing waiting list ``level`` and the ``step`` to the following reports.

    The series is first detrended by removing the monthly growth common to all providers, such as
    seasonality and shocks. ``noise`` is the provider's typical residual relative change. A step must
    appear in both the next report and the following level.
    """
    provider_window = Window.partitionBy("provider_code")
    ordered_window = provider_window.orderBy("month")
    changes = materialize(_compute_log_changes(services))
    monthly_trend = (
        changes.groupBy("month")
        .agg(F.coalesce(approx_median("change"), F.lit(0.0)).alias("usual"))
        .withColumn("tide", F.sum("usual").over(Window.orderBy("month")))
    )
    detrended = F.col("logged") - F.col("tide")
    trailing_window = ordered_window.rowsBetween(1 - _REPORTS_PER_LEVEL, 0)
    leading_window = ordered_window.rowsBetween(1, _REPORTS_PER_LEVEL)
    window_stats = changes.join(F.broadcast(monthly_trend), "month").select(
        "provider_code",
        "month",
        "tide",
        F.lead("month").over(ordered_window).alias("next_month"),
        F.max("month").over(provider_window).alias("last_month"),
        (F.lead(detrended).over(ordered_window) - detrended).alias("next_change"),
        F.lead(F.col("service_change") - F.col("usual"))
        .over(ordered_window)
        .alias("next_service_change"),
        F.sort_array(F.collect_list(detrended).over(trailing_window)).alias("earlier"),
        F.get(
            F.sort_array(F.collect_list(detrended).over(leading_window), asc=False), 1
        ).alias("after"),
        (
            F.median(F.abs(F.col("change") - F.col("usual"))).over(provider_window)
            / MAD_IN_SIGMAS
        ).alias("noise"),
    )
    return window_stats.withColumn(
        "before", F.expr("get(earlier, int((size(earlier) - 1) / 2))")
    ).selectExpr(
        "provider_code",
        "month",
        "next_month",
        "last_month",
        f"greatest(noise, {_MIN_NOISE}D) AS noise",
        "exp(before + tide) AS level",
        "if(next_change > (after - before) / 2, exp(after + tide) - exp(before + tide), NULL) AS step",
        "nvl(next_service_change > (after - before) / 2, false) AS is_broad",
    )


def _compute_log_changes(services: DataFrame) -> DataFrame:
    """Compute the log waiting total, its ``change`` and the median specialty change per provider and month."""
    log_waiting = F.log("total_waiting")

    def log_change(*keys: str) -> Column:
        return log_waiting - F.lag(log_waiting).over(
            Window.partitionBy(*keys).orderBy("month")
        )

    return (
        services.withColumn("change", log_change(*SERVICE_KEYS))
        .groupBy("provider_code", "month")
        .agg(
            *try_sum_columns("total_waiting"),
            F.percentile_approx("change", 0.5).alias("service_change"),
        )
        .withColumns({"logged": log_waiting, "change": log_change("provider_code")})
    )


def _find_closures(
    levels: DataFrame,
    known_mergers: DataFrame,
    min_silent_months: int,
    max_overlap_months: int,
) -> DataFrame:
    """Return the final reports of providers that closed without a merger record; a transfer may follow any of them."""
    last_reports = levels.filter(
        (F.add_months("last_month", min_silent_months) <= max_subquery(levels))
        & (F.add_months("month", max_overlap_months) >= F.col("last_month"))
    )
    unexplained = last_reports.join(
        known_mergers, F.expr("provider_code = old_code"), "left_anti"
    )
    return unexplained.selectExpr(
        "provider_code", "month", "last_month", "level AS size", "noise"
    )


def _find_unexplained_steps(levels: DataFrame, known_mergers: DataFrame) -> DataFrame:
    """Return step increases, net of the waiting lists transferred by recorded mergers at the same time.

    ``step_z`` is the residual step in units of the provider's typical change, and ``noise`` is its reciprocal.
    """

    def join_pre_merger_level(df: DataFrame, code_column: str) -> DataFrame:
        is_last_report = (
            "month < merger_month AND nvl(next_month >= merger_month, true)"
        )
        return df.join(
            levels, F.expr(f"provider_code = {code_column} AND {is_last_report}")
        )

    merger_months = known_mergers.selectExpr(
        "old_code", "successor_code", "trunc(effective_date, 'month') AS merger_month"
    )
    transfers = (
        join_pre_merger_level(merger_months, "old_code")
        .groupBy("successor_code", "merger_month")
        .agg(F.sum("level").alias("lists"))
    )
    explained = (
        join_pre_merger_level(transfers, "successor_code")
        .groupBy("provider_code", "month")
        .agg(F.sum("lists").alias("known"))
    )
    return (
        levels.filter("step > 0")
        .join(explained, ["provider_code", "month"], "left")
        .fillna({"known": 0})
        .filter("step > known")
        .selectExpr(
            "provider_code",
            "month",
            "is_broad",
            "step - known AS size",
            f"(step - known) / hypot(noise * (level + known), {_TRANSFER_NOISE} * known) AS step_z",
        )
        .withColumn("noise", 1 / F.col("step_z"))
    )


def _explode_scopes(events: DataFrame, catchments: DataFrame | None) -> DataFrame:
    """Explode each closure or step into one row per ``scope``: the nation, its region and each catchment area.

    A scope shared by two providers is weighted by the product of their ``closeness``. An area's weight
    is higher the less likely they are to share it by chance, so a nationwide network gains little.
    """
    events = materialize(events)
    broad_scopes = events.selectExpr(
        "*",
        f"stack(2, 'nation', 1D, 'region ' || region_code, sqrt({_SAME_REGION_WEIGHT})) AS (scope, closeness)",
    ).filter("scope IS NOT NULL")
    if catchments is None:
        return broad_scopes
    areas = catchments.select("provider_code", "area_id").dropna().distinct()
    odds = areas.agg(F.count_distinct("area_id") * _SHARED_AREA_ODDS).scalar()
    area_scopes = areas.join(
        areas.groupBy("provider_code").count(), "provider_code"
    ).select(
        "provider_code",
        F.expr("'area ' || area_id AS scope"),
        (F.sqrt(odds) / F.col("count")).alias("closeness"),
    )
    return broad_scopes.unionByName(events.join(area_scopes, "provider_code"))


def _score_step_buckets(
    closures: DataFrame, steps: DataFrame, log_tolerance: float
) -> DataFrame:
    """Score each closure against the step buckets within the size tolerance.

    ``evidence`` is the score of a bucket's best step, and ``for_all`` is the total over the bucket.
    Steps with the same month and scope and similar size and noise fit any closure equally well.
    They are pre-aggregated before the join, so every step contributes while the fan-out per
    closure stays bounded regardless of the number of providers.
    """
    size_bucket = F.round(F.log("size") * _SIZE_BUCKETS_PER_LOG_UNIT).cast("int")
    signal_strength = F.expr(
        f"if(is_broad, 1, {_NARROW_STEP_FACTOR}D) / (1 + pow({_SIGNIFICANT_STEP_Z} / step_z, 2))"
    )
    step_buckets = (
        steps.withColumns(
            {"weight": signal_strength * F.col("closeness"), "size_class": size_bucket}
        )
        .groupBy(
            "month",
            "scope",
            "size_class",
            F.expr("pow(2, round(log2(noise) * 2) / 2) AS class_noise"),
        )
        .agg(
            F.sum("weight").alias("class_weight"),
            F.max(
                F.struct("weight", "provider_code", "region_code", "size", "step_z")
            ).alias("best"),
        )
    )
    bucket_radius = int(log_tolerance * _SIZE_BUCKETS_PER_LOG_UNIT)
    sigma = f"hypot(hypot(noise, class_noise), {_TRANSFER_NOISE})"
    size_z_score = f"(size_class / {_SIZE_BUCKETS_PER_LOG_UNIT} - ln(size)) / {sigma}"
    overlap_penalty = f"if(month < last_month, {_OVERLAP_FACTOR}D, 1)"
    return (
        closures.withColumn(
            "size_class",
            F.explode(
                F.sequence(size_bucket - bucket_radius, size_bucket + bucket_radius)
            ),
        )
        .join(step_buckets, ["month", "scope", "size_class"])
        .withColumn(
            "fit",
            F.expr(
                f"exp(-pow({size_z_score}, 2) / 2) / {sigma} * {overlap_penalty} * closeness"
            ),
        )
        .selectExpr(
            "provider_code AS old_code",
            "best.provider_code AS successor_code",
            "month",
            "size AS vanished",
            "best.size AS step",
            "best.step_z",
            "nvl(best.region_code = region_code, false) AS same_region",
            "fit * best.weight AS evidence",
            "fit * class_weight AS for_all",
        )
    )


def _select_best_per_closure(candidates: DataFrame) -> DataFrame:
    """Select each closure's step with the most ``evidence`` across scopes; ``confidence`` is its share of the total."""
    step_columns = [
        "successor_code",
        "month",
        "vanished",
        "step",
        "step_z",
        "same_region",
    ]
    return (
        candidates.groupBy("old_code", *step_columns)
        .agg(*try_sum_columns("evidence", "for_all"))
        .groupBy("old_code")
        .agg(
            F.max(F.struct("evidence", *step_columns)).alias("best"),
            *try_sum_columns("for_all"),
        )
        .selectExpr(
            "old_code",
            "best.*",
            f"best.evidence / (for_all + {_NO_MERGER_EVIDENCE}) AS confidence",
        )
    )
