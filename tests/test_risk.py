"""Tests for backlog growth, snapshots, risk scores and trajectories against hand-calculated values."""

import pytest

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    make_raw_line,
    month,
    run_reference_sql,
    create_raw_df,
    collect_sorted_tuples,
)
from waitline.operators import cleaning, kpi_views, risk, snapshot
from waitline.operators.trajectory import project_recovery_trajectory
from waitline.queries.common import load_processed_lines
from waitline.settings import RiskModel

TWO_PROVIDER_LINES = [
    make_raw_line("A", "April 2023", 1000, 200, 10),
    make_raw_line("A", "May 2023", 1050, 180, 8),
    make_raw_line("B", "April 2023", 500, 150, 20),
    make_raw_line("B", "May 2023", "*", "*", "*"),
]


def processed(spark, lines):
    return cleaning.process(create_raw_df(spark, lines))


@pytest.mark.parametrize("blocks", [1, 7, 50_000])
def test_backlog_growth_is_independent_of_block_size(spark, awkward_dir, blocks):
    expected = run_reference_sql(awkward_dir, "backlog_growth")
    growth_df = snapshot.with_backlog_growth(
        load_processed_lines(spark, awkward_dir), blocks
    )
    assert_same_rows(growth_df.select(*expected.column_names), expected)


def test_table_without_row_ids_is_ordered_by_rtt_part_nulls_last(spark):
    rtt_part_totals = [(None, 400), ("b", 200), ("a", 100)]
    lines_df = processed(
        spark,
        [
            make_raw_line(total=total, rtt_part=rtt_part)
            for rtt_part, total in rtt_part_totals
        ],
    ).drop("row_id")
    growth_df = snapshot.with_backlog_growth(lines_df)
    assert dict(
        collect_sorted_tuples(growth_df, "total_waiting", "backlog_mom_pct")
    ) == {100: None, 200: 100.0, 400: 100.0}
    assert collect_sorted_tuples(
        snapshot.latest_snapshot(lines_df), "total_waiting", "backlog_mom_pct"
    ) == [(400, 100.0)]
    assert collect_sorted_tuples(
        risk.compute_risk_scores(lines_df), "composite_risk_score"
    ) == [(60.0,)]


def test_snapshot_takes_last_non_null_value_per_column(spark):
    unfiltered_df = (
        create_raw_df(spark, TWO_PROVIDER_LINES)
        .transform(cleaning.with_period)
        .transform(cleaning.with_clean_counts)
        .transform(cleaning.with_measures)
        .transform(snapshot.with_backlog_growth)
    )
    snapshot_df = snapshot.get_last_non_null_values(
        unfiltered_df, [*risk.SCORE_INPUT_COLUMNS, "backlog_mom_pct"]
    )
    scores = collect_by_key(risk.score_snapshot(snapshot_df))

    assert (
        scores["B"].total_waiting,
        scores["B"].pct_within_18wk,
        scores["B"].backlog_mom_pct,
    ) == (0, 70.0, -100.0)
    assert scores["A"][-5:] == (30.0, 20.0, 10.0, 63.97, "MEDIUM")
    assert scores["B"][-5:] == (15.0, 10.0, 5.0, 39.57, "LOW")


def test_provider_with_null_growth_is_ranked_but_has_no_composite_score(spark):
    scores = collect_by_key(
        risk.compute_risk_scores(processed(spark, TWO_PROVIDER_LINES))
    )
    assert scores["A"][1:] == (
        pytest.approx(3.973913),
        30.0,
        10.0,
        10.0,
        53.97,
        "MEDIUM",
    )
    assert scores["B"][1:] == (pytest.approx(9.565217), 15.0, 20.0, None, None, None)


def test_worse_performance_scores_higher_and_weights_are_configurable(spark):
    lines = [make_raw_line("SLOW", month(n), 10_000, 6_000, 1_200) for n in range(3)]
    lines += [make_raw_line("FAST", month(n), 10_000, 1_500, 300) for n in range(3)]
    columns = ("provider_code", "composite_risk_score", "risk_band")
    scores_df = risk.compute_risk_scores(processed(spark, lines))
    assert collect_sorted_tuples(scores_df, *columns) == [
        ("FAST", 43.04, "MEDIUM"),
        ("SLOW", 72.61, "HIGH"),
    ]

    long_wait_only_model = RiskModel(
        performance_points=0, backlog_points=0, long_wait_points=100, growth_points=0
    )
    scores_df = risk.compute_risk_scores(processed(spark, lines), long_wait_only_model)
    assert collect_sorted_tuples(scores_df, *columns) == [
        ("FAST", 50.0, "MEDIUM"),
        ("SLOW", 100.0, "HIGH"),
    ]


def test_trajectory_projects_months_to_meet_standard(spark):
    rates = {
        "RISING": [81, 83, 85, 87],
        "THERE": [95, 95, 95, 95],
        "YOUNG": [50, 60, 70],
        "CREEPING": [50, 50.01, 50.02, 50.03],
        "BACK AGAIN": [70.1, 70.3, 70.7, 70.1],
    }
    lines = [
        make_raw_line(provider, month(2 * n), 10_000, round(10_000 - 100 * pct))
        for provider, history in rates.items()
        for n, pct in enumerate(history)
    ]
    projections = collect_by_key(project_recovery_trajectory(processed(spark, lines)))
    assert {provider: row[-2:] for provider, row in projections.items()} == {
        "RISING": (2.0, True),
        "THERE": (999.0, False),
        "YOUNG": (999.0, False),
        "CREEPING": (4197.0, False),
        "BACK AGAIN": (999.0, False),
    }


def test_kpi_views_are_sorted_in_display_order(spark, awkward_dir):
    lines_df = load_processed_lines(spark, awkward_dir)
    trend_df = kpi_views.compute_national_trend(lines_df)
    latest_df = kpi_views.compute_provider_latest(
        lines_df, risk.compute_risk_scores(lines_df, RiskModel(medium_up_to=41))
    )
    for view_df, column, descending in [
        (trend_df, "period_date", True),
        (kpi_views.recovery_progress(trend_df), "period_date", True),
        (latest_df, "pct_within_18wk", False),
        (kpi_views.compute_specialty_latest(lines_df), "pct_over_18wk", True),
        (kpi_views.high_risk_providers(latest_df), "composite_risk_score", True),
    ]:
        values = [row[column] for row in view_df.collect() if row[column] is not None]
        assert len(set(values)) > 1 and values == sorted(values, reverse=descending)
