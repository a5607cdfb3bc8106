"""Tests for reports against hand-calculated values, as a check independent of the reference SQL."""

from datetime import date, datetime

import pytest

from tests.helpers import (
    create_df,
    make_raw_line,
    month,
    assign_row_ids,
    collect_sorted_tuples,
    write_lines_parquet,
)
from waitline.queries import forecasts, loading, performance, quality, risk
from waitline.schemas import INPUT_SCHEMAS


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes raw lines and other input tables to a data directory and runs a query on it."""

    def run_query(query, lines, **tables):
        write_lines_parquet(tmp_path / "rtt_raw.parquet", assign_row_ids(lines))
        for name, rows in tables.items():
            create_df(spark, rows, INPUT_SCHEMAS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return query(spark, str(tmp_path))

    return run_query


def test_backlog_clearance_is_minimum_for_rounded_rate_to_meet_standard(report):
    counts_by_provider = {
        "A": (100_000, 8_004),
        "B": (100_000, 8_006),
        "C": (100, 9),
        "D": (100, 54),
        "E": (7, 7),
        "F": (5, 9),
    }
    lines = [
        make_raw_line(code, total=total, over_18=over_18)
        for code, (total, over_18) in counts_by_provider.items()
    ]
    waits_to_clear = dict(
        collect_sorted_tuples(
            report(performance.backlog_clearance, lines),
            "provider_code",
            "waits_to_clear",
        )
    )
    # 91,996 of 100,000 rounds to 92.0. B has 91.9949% of 99,999 and 91.9958% of 99,998; C has 91.92% of 99.
    assert waits_to_clear == {"A": 0, "B": 2, "C": 2, "D": 50, "E": 7, "F": 5}


def test_breach_streak_ends_only_when_reported_month_meets_standard(report):
    lines = [
        make_raw_line(period=month(n), over_18=over_18)
        for n, over_18 in {0: 9, 1: 20, 4: 20, 5: 8, 6: 50}.items()
    ]
    assert collect_sorted_tuples(report(performance.breach_streaks, lines)) == [
        ("A", month(0), month(4), 3, 80.0, month(1), False),
        ("A", month(6), month(6), 1, 50.0, month(6), True),
    ]


def test_reporting_gaps_extend_to_latest_month_in_dataset(report):
    lines = [
        make_raw_line("A", month(0), 10),
        make_raw_line("A", month(3), 30),
        make_raw_line("B", month(5)),
    ]
    assert collect_sorted_tuples(report(quality.reporting_gaps, lines)) == [
        ("A", month(1), month(2), 2, False, 10, 30),
        ("A", month(4), month(5), 2, True, 30, None),
    ]


def test_suppressed_counts_can_make_compliance_uncertain(report):
    lines = [
        make_raw_line("A", total=25, over_18="*", over_52=" * "),
        make_raw_line("A", total=25, over_18=1),
        make_raw_line("B", over_18="*"),
    ]
    assert collect_sorted_tuples(
        report(quality.suppression_bounds, lines).drop("month")
    ) == [
        ("A", 50, 1, 5, 1, 5, 90.0, 98.0, "UNCERTAIN"),
        ("B", 100, 0, 4, 1, 1, 96.0, 100.0, "MEETS"),
    ]


def test_seasonal_index_is_ratio_to_centred_moving_average(report):
    lines = [
        make_raw_line(period=month(n), total={0: 300, 6: 300}.get(n, 100))
        for n in range(13)
    ]
    # Centred 12-month moving average: (150 + 10 * 100 + 300 + 50) / 12 = 125
    assert collect_sorted_tuples(report(forecasts.seasonal_profile, lines)) == [
        ("A", 7, 1, 2.4, False)
    ]


def test_revision_diff_compares_totals_and_ignores_formatting(report):
    existing_lines = [
        make_raw_line("SAME"),
        make_raw_line("GONE"),
        make_raw_line("MOVED", total=60),
        make_raw_line("MOVED", total=40, over_18=0, over_52=0),
    ]
    revised_lines = [
        make_raw_line("SAME", "2024-01", "1e2"),
        make_raw_line("MOVED", total=101),
        make_raw_line("NEW"),
    ]
    reissues = [{**line, "issued_at": datetime(2024, 5, 2)} for line in revised_lines]
    reissues = assign_row_ids(
        [*reissues, make_raw_line("SUPERSEDED", issued_at=datetime(2024, 5, 1))]
    )
    diff_df = report(loading.revision_diff, existing_lines, rtt_reissues=reissues * 2)
    assert collect_sorted_tuples(
        diff_df,
        "provider_code",
        "change_type",
        "old_total_waiting",
        "new_total_waiting",
    ) == [
        ("GONE", "removed", 100, None),
        ("MOVED", "changed", 100, 101),
        ("NEW", "added", None, 100),
    ]


def test_regional_cube_counts_distinct_providers_and_keeps_unknown_dimensions(report):
    cube_df = report(
        performance.regional_cube,
        [
            make_raw_line("A"),
            make_raw_line("A", total=300, specialty_code="999"),
            make_raw_line("B", over_18=30),
        ],
        provider_directory=[(1, "A", "A", "clinic", "Q1", month(0), None)],
        specialty_codes=[("100", "Surgery", "Surgical")],
    )
    assert collect_sorted_tuples(
        cube_df,
        "level",
        "region_code",
        "specialty_group",
        "provider_count",
        "pct_within_18wk",
    ) == [
        ("group", None, "Surgical", 2, 80.0),
        ("group", None, "unknown", 1, 96.67),
        ("national", None, None, 2, 90.0),
        ("region", "Q1", None, 1, 95.0),
        ("region", "unknown", None, 1, 70.0),
        ("region_group", "Q1", "Surgical", 1, 90.0),
        ("region_group", "Q1", "unknown", 1, 96.67),
        ("region_group", "unknown", "Surgical", 1, 70.0),
    ]


def test_missing_returns_are_forward_filled_up_to_six_months_until_merger_or_latest_month(
    report,
):
    lines = [
        make_raw_line("A", month(0)),
        make_raw_line("A", month(8)),
        make_raw_line("MERGED", month(0)),
        make_raw_line("LATEST", month(9)),
    ]
    mergers = [("MERGED", "A", date(2018, 3, 15)), ("A", "A", month(1))]
    estimates_df = report(
        performance.estimate_missing_returns, lines, provider_mergers=mergers
    ).filter("is_estimated")
    assert sorted(
        collect_sorted_tuples(estimates_df, "provider_code", "month", "source_month")
    ) == [
        *(("A", month(n), month(0)) for n in range(1, 7)),
        ("A", month(9), month(8)),
        ("MERGED", month(1), month(0)),
    ]


def test_attribution_effects_sum_to_national_rate_change(report):
    before = [
        make_raw_line("STAYS", month(0), 100, 20),
        make_raw_line("LEAVES", month(0), 100, 60),
    ]
    after = [
        make_raw_line("STAYS", month(2), 300, 30),
        make_raw_line("ENTERS", month(2), 100, 50, specialty_code=None),
    ]
    effects_df = report(performance.rate_change_attribution, before + after).drop(
        "month", "specialty_code"
    )
    # The national rate rises from 60% to 80%, so the effects sum to 20 percentage points.
    assert collect_sorted_tuples(effects_df) == [
        (month(0), "ENTERS", "entered", 0, 0, -2.5),
        (month(0), "LEAVES", "left", 0, 0, 10),
        (month(0), "STAYS", "both", 5, 7.5, 0),
    ]


def test_backtest_predicts_on_track_for_steady_improvement_regardless_of_outcome(
    report,
):
    lines = [
        make_raw_line(code, month(n), over_18=20 - 2 * n)
        for code in ("A", "B")
        for n in range(4)
    ]
    lines += [
        make_raw_line("A", month(17), over_18=8),
        make_raw_line("B", month(17), over_18=9),
    ]
    backtest_df = report(risk.trajectory_backtest, lines).filter(
        f"period_date >= '{month(2)}'"
    )
    assert collect_sorted_tuples(
        backtest_df,
        "provider_code",
        "period_date",
        "months_to_92pct",
        "months_taken",
        "outcome",
    ) == [
        ("A", month(2), 999, None, "missed_as_predicted"),
        ("A", month(3), 3, 14, "met_as_predicted"),
        ("B", month(2), 999, None, "missed_as_predicted"),
        ("B", month(3), 3, None, "false_hope"),
    ]
