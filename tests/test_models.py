"""Tests for peer group clustering and the breach classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    create_df,
    month,
    run_reference_sql_as_pandas,
    collect_sorted_tuples,
)
from waitline.operators.peers import FEATURES, assign_peer_groups
from waitline.plans.scoring import predict_breach_probabilities, train_breach_model
from waitline.queries import risk
from waitline.queries.common import load_provider_monthly
from waitline.sources.warehouse import Warehouse

MONTHLY_SCHEMA = "provider_code string, month date, total_waiting long, pct_within_18wk double, pct_over_52wk double"


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_peer_groups_are_compact_converged_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    peers_pdf, rerun_pdf = (
        risk.provider_peer_groups(spark, data_dir)
        .toPandas()
        .sort_values("provider_code")
        for _ in range(2)
    )
    points = peers_pdf[list(FEATURES)].to_numpy()
    np.testing.assert_allclose(
        [points.mean(axis=0), points.std(axis=0)], [[0] * 3, [1] * 3], atol=1e-9
    )

    centroids = peers_pdf.groupby("peer_group")[list(FEATURES)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        peers_pdf.distance,
        distances[np.arange(len(peers_pdf)), peers_pdf.peer_group - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == peers_pdf.peer_group).mean() >= 0.95
    assert (peers_pdf.distance**2).sum() <= (points**2).sum() / 2
    assert list(peers_pdf.peer_group) == list(rerun_pdf.peer_group)


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_identical_points_share_a_peer_group_with_few_distinct_points(spark, distinct):
    rows = [
        (f"P{n}", month(0), 10 ** (n % distinct), 150.0 + n, 0.1)
        for n in range(3 * distinct)
    ]
    peers_pdf = assign_peer_groups(create_df(spark, rows, MONTHLY_SCHEMA)).toPandas()
    assert set(peers_pdf.peer_group) == set(range(1, min(distinct, 5) + 1))
    assert (peers_pdf.groupby("z_size").peer_group.nunique() == 1).all()
    assert (peers_pdf[["z_rate", "z_long_waits"]] == 0).all(axis=None)


def test_breach_model_predicts_held_out_months_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    predictions_df = risk.breach_classifier(spark, medium_dir, tmp_path)
    labelled_pdf = (
        predictions_df.toPandas().dropna(subset="breached").astype({"breached": bool})
    )
    positive_scores, negative_scores = (
        labelled_pdf.probability[labelled_pdf.breached == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.85
    assert (
        (labelled_pdf.probability - labelled_pdf.breached) ** 2
    ).mean() < labelled_pdf.breached.var(ddof=0)

    monthly_pdf = run_reference_sql_as_pandas(medium_dir, "provider_monthly")
    rates = {
        (r.provider_code, r.month.year * 12 + r.month.month): r.pct_within_18wk
        for r in monthly_pdf.itertuples()
    }
    for row in labelled_pdf.itertuples():
        assert row.breached == (
            rates[row.provider_code, row.month.year * 12 + row.month.month + 6] < 92
        )

    rescored_df = predict_breach_probabilities(
        Warehouse.open(spark, tmp_path), load_provider_monthly(spark, medium_dir)
    )
    assert_same_rows(
        rescored_df.where(F.col("month") >= labelled_pdf.month.min()), predictions_df
    )


def test_future_months_do_not_leak_into_breach_probabilities(spark, warehouse):
    rng = np.random.default_rng(4)
    rates = 92 + rng.normal(0, 3, (30, 1)) + rng.normal(0, 1, (30, 40))

    def predict_early_months(shift_from_month_30):
        rows = [
            (f"P{p}", month(n), 100, rates[p, n] + shift_from_month_30 * (n >= 30), 0.0)
            for p, n in np.ndindex(30, 40)
        ]
        predictions_df = train_breach_model(
            warehouse, create_df(spark, rows, MONTHLY_SCHEMA)
        )
        return (
            predictions_df.where(F.col("month") < month(30)).drop("breached").toArrow()
        )

    assert_same_rows(predict_early_months(0), predict_early_months(-20))


@pytest.mark.parametrize(
    ("months", "pct", "expected"), [(30, 50.0, 1.0), (30, 99.0, 0.0), (5, 50.0, 0.5)]
)
def test_breach_model_predicts_constant_without_both_classes(
    spark, warehouse, months, pct, expected
):
    monthly_df = create_df(
        spark, [("A", month(n), 100, pct, 0.0) for n in range(months)], MONTHLY_SCHEMA
    )
    assert collect_sorted_tuples(
        train_breach_model(warehouse, monthly_df), "probability"
    ) == [(expected,)] * min(months, 12)
