"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import run_reference_sql_as_pandas, collect_sorted_tuples
from waitline.operators.sketches import active_providers
from waitline.queries import performance, risk


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_rate_quantiles_are_within_rank_error(spark, data_dir):
    lines_pdf = run_reference_sql_as_pandas(data_dir, "dated_lines")
    groups = (
        pd.concat([lines_pdf, lines_pdf.assign(period_year=0)])
        .groupby(["specialty_code", "period_year"])
        .pct_within_18wk
    )
    rows = performance.approx_rate_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = np.sort(groups.get_group((row.specialty_code, row.period_year or 0)))
        assert row.row_count == len(values)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_active_provider_counts_are_exact_at_low_cardinality(spark, data_dir):
    lines_pdf = run_reference_sql_as_pandas(data_dir, "dated_lines").dropna(
        subset="specialty_code"
    )
    lines_pdf["number"] = lines_pdf.period_year * 12 + lines_pdf.period_month
    lines_by_specialty = dict(
        list(
            lines_pdf.groupby("specialty_code")[
                ["number", "provider_code", "over_52_weeks"]
            ]
        )
    )
    rows = performance.approx_active_providers(spark, data_dir).collect()
    assert len(rows) == lines_pdf.groupby(["specialty_code", "month"]).ngroups
    for row in rows:
        specialty_pdf = lines_by_specialty[row.specialty_code]
        window_pdf = specialty_pdf[
            (row.month.year * 12 + row.month.month - specialty_pdf.number).between(
                0, 11
            )
        ]
        long_waits_pdf = window_pdf[window_pdf.over_52_weeks > 0]
        assert row[2:] == (
            len(window_pdf),
            window_pdf.provider_code.nunique(),
            long_waits_pdf.provider_code.nunique(),
        )


def test_active_provider_counts_are_within_tolerance_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    lines_df = spark.range(200_000).selectExpr(
        "string(id) AS provider_code",
        "'100' AS specialty_code",
        "make_date(2023, int(id % 2) + 1, 1) AS period_date",
        "id % 4 DIV 2 AS over_52_weeks",
    )
    columns = ("month", "active_providers", "long_wait_providers")
    estimates = collect_sorted_tuples(active_providers(lines_df), *columns)
    assert [count for row in estimates for count in row[1:]] == pytest.approx(
        [100_000, 50_000, 200_000, 100_000], rel=0.05
    )
    assert (
        collect_sorted_tuples(
            active_providers(lines_df.union(lines_df).repartition(5)), *columns
        )
        == estimates
    )


def test_approx_service_risk_is_within_tolerance(spark, data_dir):
    key_columns = ["provider_code", "specialty_code", "month"]
    approx_pdf = (
        risk.approx_service_risk(spark, data_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    exact_pdf = (
        run_reference_sql_as_pandas(data_dir, "exact_service_risk")
        .set_index(key_columns)
        .sort_index()
    )
    assert approx_pdf.index.equals(exact_pdf.index)
    tolerances = dict.fromkeys(
        [
            "total_waiting",
            "over_52_weeks",
            "pct_within_18wk",
            "growth_pct",
            "score_rtt",
        ],
        1e-9,
    )
    tolerances |= {
        "score_backlog": 0.3,
        "score_52wk": 0.2,
        "score_growth": 0.1,
        "composite_risk_score": 0.6,
    }
    for column, tolerance in tolerances.items():
        np.testing.assert_allclose(
            approx_pdf[column], exact_pdf[column], atol=tolerance, rtol=0
        )
