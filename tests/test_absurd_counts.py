"""Test with synthetic data that counts at the 64-bit limits affect only the metrics derived from them."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import (
    make_raw_line,
    month,
    assign_row_ids,
    create_raw_df,
    collect_sorted_tuples,
    write_lines_parquet,
)
from waitline.operators import revisions
from waitline.queries import forecasts, mergers, performance, quality, risk

MAX_LONG = 2**63 - 1
LATEST = f"month = DATE '{month(72)}'"


def make_overflow_lines():
    """Yield rows where ``B`` is valid, ``A`` overflows when summed, and the rest overflow on any further addition."""
    for month_index in range(44, 73):
        period = f"{month(month_index):%B %Y}"
        yield make_raw_line("B", period, 100 + month_index)
        yield from (
            make_raw_line(code, period, MAX_LONG, MAX_LONG, MAX_LONG)
            for code in ("A", "A", "Q1", "Q1", "OLD", "NEW")
        )
        yield make_raw_line(
            "TWIN1",
            period,
            MAX_LONG if month_index % 2 else 1,
            "*",
            -MAX_LONG - 1 if month_index % 3 else MAX_LONG,
        )
        yield make_raw_line("TWIN2", period, MAX_LONG, -5)
        yield from (
            make_raw_line("a", period, 1, MAX_LONG, 0, specialty_code=code)
            for code in ("012", "12")
        )
    yield from (make_raw_line("CLOSED", "May 2022", MAX_LONG) for _ in range(2))


@pytest.fixture(scope="module")
def absurd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("absurd")
    write_edge_case_tables(data_dir)
    write_lines_parquet(
        data_dir / "rtt_raw.parquet", assign_row_ids(make_overflow_lines())
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "report",
    [
        performance.provider_heatmap,
        performance.risk_matrix,
        performance.worst_specialties_per_provider,
        performance.mix_adjusted_performance,
        performance.regional_cube,
        quality.repeated_cells,
        quality.regional_reconciliation,
        mergers.merger_discontinuities,
        mergers.unrecorded_merger_detection,
        risk.provider_peer_groups,
        forecasts.seasonal_profile,
        forecasts.trend_break_detection,
        forecasts.forecast_all_series,
        forecasts.long_wait_forecast,
    ],
)
def test_report_returns_rows_despite_overflow(spark, absurd_dir, report):
    assert report(spark, absurd_dir).collect()


def test_overflow_does_not_affect_other_providers(spark, absurd_dir):
    bounds_df = quality.suppression_bounds(spark, absurd_dir).filter(
        f"{LATEST} AND provider_code IN ('A', 'B')"
    )
    assert set(
        collect_sorted_tuples(bounds_df, "provider_code", "total_waiting", "verdict")
    ) == {
        ("A", None, "UNCERTAIN"),
        ("B", 172, "MEETS"),
    }


def test_provider_with_null_rate_is_excluded_from_best_and_worst(spark, absurd_dir):
    headline_df = performance.headline_figures(spark, absurd_dir)
    assert collect_sorted_tuples(
        headline_df, "best_provider", "worst_provider", "peak_waiting"
    ) == [("TWIN1", "NEW", None)]


def test_long_wait_shares_are_computed_when_cumulative_sum_overflows(spark, absurd_dir):
    top_providers_df = performance.long_wait_concentration(spark, absurd_dir).filter(
        f"{LATEST} AND in_first_80pct"
    )
    shares_df = top_providers_df.selectExpr(
        "provider_code", "cumulative_over_52", "round(cumulative_share_pct)"
    )
    assert set(collect_sorted_tuples(shares_df)) == {
        ("NEW", MAX_LONG, 33),
        ("OLD", None, 67),
        ("TWIN1", None, 100),
    }


def test_diff_classifies_overflowed_cell_as_changed_not_added(spark):
    existing_df = create_raw_df(
        spark, [make_raw_line(total=MAX_LONG, over_18=5, over_52=0)] * 2
    )
    revised_df = create_raw_df(spark, [make_raw_line(over_52=0)]).selectExpr(
        "*", "TIMESTAMP_NTZ '2024-04-01' AS issued_at"
    )
    assert collect_sorted_tuples(
        revisions.diff_revisions(existing_df, revised_df),
        "change_type",
        "old_total_waiting",
    ) == [("changed", None)]
