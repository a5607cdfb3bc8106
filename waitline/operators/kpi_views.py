"""The five dashboard views.

Each is defined once, as Spark SQL with placeholders for its inputs. The functions here bind the
placeholders to DataFrames; :mod:`waitline.plans.publishing` substitutes table and view names, which
Spark resolves on every query, so published views reflect the current contents of their tables.

The unpartitioned windows only process one row per period.
"""

from pyspark.sql import DataFrame

from waitline.functions.labels import performance_status_sql, size_band_sql
from waitline.functions.numbers import try_sum_columns
from waitline.schemas import TOTAL_COLUMNS
from waitline.settings import STANDARD, Standard
from waitline.sources.scratch import materialize

_LATEST_PERIOD_FILTER = "period_date = (SELECT max(period_date) FROM {rtt_processed})"


def build_view_definitions(standard: Standard = STANDARD) -> dict[str, str]:
    """Return the SQL query for each view name, in dependency order."""
    return {
        "v_national_rtt_trend": _national_trend_sql(standard),
        "v_trust_rtt_latest": _provider_latest_sql(standard),
        "v_specialty_rtt": _specialty_latest_sql(),
        "v_high_risk_trusts": _high_risk_sql(standard),
        "v_recovery_progress": _recovery_progress_sql(),
    }


def aggregate_period_totals(processed: DataFrame, *keys: str) -> DataFrame:
    """Materialize totals by ``keys`` and period, so a latest-period view scans lazily parsed lines only once.

    This is unnecessary for the stored table, where a view reads only the latest partition.
    """
    return materialize(
        processed.groupBy(*keys, "period_date").agg(*try_sum_columns(*TOTAL_COLUMNS))
    )


def compute_national_trend(
    processed: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Return national totals, rate, gap to the standard and three-period rolling average, newest period first."""
    lines = processed.select("period_date", *TOTAL_COLUMNS)
    return lines.sparkSession.sql(_national_trend_sql(standard), rtt_processed=lines)


def compute_provider_latest(
    processed: DataFrame, scores: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Return totals, status and risk per provider code and name for the latest period, worst first."""
    return processed.sparkSession.sql(
        _provider_latest_sql(standard),
        rtt_processed=processed.select(
            "provider_code", "provider_name", "period_date", *TOTAL_COLUMNS
        ),
        trust_risk_scores=scores.select(
            "provider_code", "composite_risk_score", "risk_band"
        ),
    )


def compute_specialty_latest(processed: DataFrame) -> DataFrame:
    """Rank specialty names by their share of waits over 18 weeks in the latest period, worst first."""
    lines = processed.select("specialty_name", "period_date", *TOTAL_COLUMNS)
    return lines.sparkSession.sql(_specialty_latest_sql(), rtt_processed=lines)


def high_risk_providers(latest: DataFrame, standard: Standard = STANDARD) -> DataFrame:
    """Return the intervention list: the high-risk rows of :func:`compute_provider_latest`, highest score first."""
    return latest.sparkSession.sql(
        _high_risk_sql(standard), v_trust_rtt_latest=latest.drop("period_date")
    )


def recovery_progress(trend: DataFrame) -> DataFrame:
    """Compare each row of :func:`compute_national_trend` with those one and twelve rows earlier, newest first."""
    rates = trend.select("period_date", "total_waiting", "pct_within_18wk")
    return rates.sparkSession.sql(_recovery_progress_sql(), v_national_rtt_trend=rates)


def _round_sql(expression: str) -> str:
    return f"round(({expression}) * 100) / 100"


def _pct_of_total_sql(numerator: str) -> str:
    return f"try_divide({numerator} * 100D, total_waiting)"


def _grouped_totals_sql(keys: str, condition: str = "true") -> str:
    sum_exprs = ", ".join(f"try_sum({name}) AS {name}" for name in TOTAL_COLUMNS)
    return f"(SELECT {keys}, {sum_exprs} FROM {{rtt_processed}} WHERE {condition} GROUP BY {keys})"


def _national_trend_sql(standard: Standard) -> str:
    rate = _pct_of_total_sql("within_18_weeks")
    return f"""
        SELECT period_date, year(period_date) AS period_year, month(period_date) AS period_month,
               {", ".join(TOTAL_COLUMNS)},
               {_round_sql(rate)} AS pct_within_18wk,
               {standard.target_pct}D AS target_pct,
               {_round_sql(f"{standard.target_pct}D - {rate}")} AS gap_to_target_pct,
               avg({_round_sql(rate)}) OVER last_three AS rolling_3m_pct
        FROM {_grouped_totals_sql("period_date")}
        WINDOW last_three AS (ORDER BY period_date NULLS LAST ROWS 2 PRECEDING)
        ORDER BY period_date DESC"""


def _provider_latest_sql(standard: Standard) -> str:
    rate = _round_sql(_pct_of_total_sql("within_18_weeks"))
    return f"""
        SELECT provider_code AS trust_code, provider_name AS trust_name, period_date,
               total_waiting, within_18_weeks, over_52_weeks,
               {rate} AS pct_within_18wk,
               {performance_status_sql(rate, standard)} AS performance_status,
               composite_risk_score, risk_band
        FROM {_grouped_totals_sql("provider_code, provider_name, period_date", _LATEST_PERIOD_FILTER)}
        LEFT JOIN (SELECT provider_code, composite_risk_score, risk_band FROM {{trust_risk_scores}})
            USING (provider_code)
        ORDER BY pct_within_18wk NULLS LAST, trust_code, trust_name"""


def _specialty_latest_sql() -> str:
    return f"""
        SELECT specialty_name AS specialty, period_date, total_waiting, over_18_weeks,
               {_round_sql(_pct_of_total_sql("over_18_weeks"))} AS pct_over_18wk,
               {_round_sql(_pct_of_total_sql("over_52_weeks"))} AS pct_over_52wk,
               rank() OVER worst_first AS worst_rank
        FROM {_grouped_totals_sql("specialty_name, period_date", _LATEST_PERIOD_FILTER)}
        WINDOW worst_first AS (PARTITION BY period_date ORDER BY {_pct_of_total_sql("over_18_weeks")} DESC)
        ORDER BY worst_rank, specialty"""


def _high_risk_sql(standard: Standard) -> str:
    return f"""
        SELECT trust_code, trust_name, total_waiting, pct_within_18wk,
               {_round_sql(f"{standard.target_pct}D - pct_within_18wk")} AS gap_to_target_pct,
               over_52_weeks, composite_risk_score, risk_band,
               {size_band_sql("total_waiting")} AS trust_size_band
        FROM {{v_trust_rtt_latest}}
        WHERE risk_band = 'HIGH'
        ORDER BY composite_risk_score DESC, trust_code, trust_name"""


def _recovery_progress_sql() -> str:
    return f"""
        SELECT period_date, total_waiting, pct_within_18wk, prev_month_waiting, prev_month_pct,
               total_waiting - prev_month_waiting AS waiting_mom_change,
               {_round_sql("pct_within_18wk - prev_month_pct")} AS rtt_pct_mom_change,
               same_month_last_year_pct,
               {_round_sql("pct_within_18wk - same_month_last_year_pct")} AS rtt_pct_yoy_change
        FROM (
            SELECT period_date, total_waiting, pct_within_18wk,
                   lag(total_waiting) OVER periods AS prev_month_waiting,
                   lag(pct_within_18wk) OVER periods AS prev_month_pct,
                   lag(pct_within_18wk, 12) OVER periods AS same_month_last_year_pct
            FROM {{v_national_rtt_trend}}
            WINDOW periods AS (ORDER BY period_date NULLS LAST)
        )
        ORDER BY period_date DESC"""
