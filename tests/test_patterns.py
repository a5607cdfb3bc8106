"""Test trend breaks against a brute-force search, and shared breaks and unrecorded mergers against known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    collect_by_key,
    create_df,
    month,
    run_reference_sql_as_pandas,
    collect_sorted_tuples,
)
from waitline.operators.merger_search import detect_unrecorded_mergers
from waitline.operators.mergers import resolve_final_successors
from waitline.operators.patterns import detect_shared_breaks
from waitline.operators.rollups import aggregate_monthly_totals
from waitline.queries import forecasts, mergers
from waitline.queries.common import load_processed_lines
from waitline.schemas import INPUT_SCHEMAS, SERVICE_KEYS
from waitline.settings import PANDEMIC_CHANGEPOINTS
from waitline.sources.inputs import read_input


def create_monthly_df(spark, waiting_lists):
    rows = [
        (code, month(n), round(total))
        for code, totals in waiting_lists.items()
        for n, total in enumerate(totals)
        if total
    ]
    return create_df(
        spark, rows, "provider_code string, month date, total_waiting long"
    )


def fit_least_squares(y, *regressors):
    design_matrix = np.column_stack([np.ones(len(y)), *regressors])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    return np.sqrt(np.mean((y - design_matrix @ coefficients) ** 2)), coefficients


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_trend_breaks_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    breaks_by_provider = collect_by_key(
        forecasts.trend_break_detection(spark, data_dir)
    )
    histories = (
        run_reference_sql_as_pandas(data_dir, "provider_monthly")
        .sort_values("month")
        .groupby("provider_code")
    )
    assert set(breaks_by_provider) == {
        provider for provider, history in histories if len(history) >= 24
    }
    for provider, row in breaks_by_provider.items():
        history = histories.get_group(provider)
        x = np.array(
            [(day.year - 2020) * 12 + day.month for day in history.month], float
        )
        y = history.total_waiting.to_numpy(float)
        fits = {
            day: fit_least_squares(y, x, np.maximum(x - knot, 0))
            for day, knot in list(zip(history.month, x))[6:-6]
        }
        rmse, (_, slope, slope_change) = fits[row.break_month]
        tolerance = {"abs": 1e-6 * y.max()}
        assert (rmse, row.bent_rmse) == pytest.approx(
            [min(fit_rmse for fit_rmse, _ in fits.values())] * 2, **tolerance
        )
        assert (row.slope_before, row.slope_after) == pytest.approx(
            (slope, slope + slope_change), **tolerance
        )
        assert row.line_rmse == pytest.approx(fit_least_squares(y, x)[0], **tolerance)


def test_shared_break_detection_ignores_seasonality_and_one_dominant_provider(spark):
    rng = np.random.default_rng(5)
    n = np.arange(72)
    shared_signal = (
        0.1 * np.cos(n * np.pi / 6)
        + 0.03 * np.maximum(n - 20, 0)
        - 0.03 * np.maximum(n - 29, 0)
    )
    waiting_lists = {
        f"P{k}": 5000
        * np.exp(shared_signal + rng.normal(0, 0.01, 72))
        * (rng.random(72) > 0.03)
        for k in range(80)
    }
    waiting_lists["GIANT"] = 1e9 * np.exp(0.05 * np.maximum(n - 50, 0))
    breaks_df = detect_shared_breaks(create_monthly_df(spark, waiting_lists))
    assert sorted(collect_sorted_tuples(breaks_df, "break_month", "direction")) == [
        (month(20), "up"),
        (month(29), "down"),
    ]


def test_detects_pandemic_changepoints(spark, medium_dir):
    breaks_df = forecasts.shared_break_discovery(spark, medium_dir)
    assert sorted(collect_by_key(breaks_df, "break_month")) == list(
        PANDEMIC_CHANGEPOINTS
    )


def test_detects_synthetic_mergers_among_false_candidates(spark):
    rng = np.random.default_rng(2)
    n = np.arange(36)

    def make_history(size, step=0, step_month=0):
        return (
            (size + step * (n >= step_month))
            * (1 + 0.05 * np.cos(n * np.pi / 6))
            * rng.normal(1, 0.003, 36)
        )

    waiting_lists = {f"STEADY{k}": make_history(1000 + 100 * k) for k in range(20)}
    waiting_lists |= {
        "GONE": make_history(2000, -2000, 12),
        "HEIR": make_history(5000, 2100, 12),
        "FAR": make_history(5000, 2000, 12),
    }
    waiting_lists |= {
        "SPIKE": make_history(5000) + 2000 * (n == 12),
        "LATER": make_history(5000, 2000, 16),
    }
    waiting_lists |= {"BIG": make_history(5000, 9000, 12)}
    waiting_lists |= {
        "KNOWN": make_history(700, -700, 20),
        "KNOWN HEIR": make_history(900, 700, 20),
        "CLOSED": make_history(700, -700, 20),
    }
    waiting_lists |= {
        "UNLISTED": make_history(300, -300, 25),
        "UNLISTED HEIR": make_history(400, 300, 25),
        "LATE": make_history(50, -50, 35),
    }
    waiting_lists |= {
        "STRAY": 2000 * (n == 15),
        "NARROW/1": make_history(200, 300, 25),
        "NARROW/2": make_history(200),
    }
    recorded_df = create_df(
        spark, [("KNOWN", "KNOWN HEIR", month(20))], INPUT_SCHEMAS["provider_mergers"]
    )
    regions = {
        "GONE": "Q1",
        "HEIR": "Q1",
        "SPIKE": "Q1",
        "LATER": "Q1",
        "BIG": "Q1",
        "FAR": "Q2",
    }
    records = [
        {"record_id": k, "provider_code": code, "region_code": regions[code]}
        for k, code in enumerate(regions)
    ]
    directory_df = create_df(spark, records, INPUT_SCHEMAS["provider_directory"])

    services_df = create_monthly_df(spark, waiting_lists).withColumns(
        {
            "specialty_code": F.col("provider_code"),
            "provider_code": F.substring_index("provider_code", "/", 1),
        }
    )
    detected_df = detect_unrecorded_mergers(services_df, recorded_df, directory_df)
    assert collect_sorted_tuples(
        detected_df,
        "old_code",
        "verdict",
        "successor_code",
        "effective_date",
        "same_region",
    ) == [
        ("CLOSED", "no_candidate", None, None, None),
        ("GONE", "likely_merger", "HEIR", month(12), True),
        ("STRAY", "likely_merger", "LATER", month(16), False),
        ("UNLISTED", "likely_merger", "UNLISTED HEIR", month(25), False),
    ]


def test_detects_successor_despite_closer_size_matches_and_reports_short_lived_providers(
    spark,
):
    rng, n = np.random.default_rng(3), np.arange(30)

    def make_history(size, step=0):
        return (size + step * (n >= 12)) * rng.normal(1, 0.001, 30)

    waiting_lists = {f"STEADY{k}": make_history(1000 + 100 * k) for k in range(30)}
    waiting_lists |= {
        "GONE": make_history(2000, -2000),
        "HEIR": make_history(5000, 2100),
        "YOUNG": 77 * np.isin(n, [20, 21]),
    }
    for k, step in enumerate([1950, 1990, 2010, 2050]):
        waiting_lists |= {
            f"DECOY{k}/1": make_history(900, step),
            f"DECOY{k}/2": make_history(900),
            f"DECOY{k}/3": make_history(900),
        }
    services_df = create_monthly_df(spark, waiting_lists).withColumns(
        {
            "specialty_code": F.col("provider_code"),
            "provider_code": F.substring_index("provider_code", "/", 1),
        }
    )
    empty_dfs = (
        create_df(spark, [], INPUT_SCHEMAS[name])
        for name in ("provider_mergers", "provider_directory")
    )
    assert collect_sorted_tuples(
        detect_unrecorded_mergers(services_df, *empty_dfs),
        "old_code",
        "verdict",
        "successor_code",
    ) == [
        ("GONE", "likely_merger", "HEIR"),
        ("YOUNG", "no_candidate", None),
    ]


def test_detects_recorded_mergers_when_merger_table_is_empty(spark, medium_dir):
    recorded_df = read_input(spark, medium_dir, "provider_mergers")
    directory_df = read_input(spark, medium_dir, "provider_directory")
    services_df = aggregate_monthly_totals(
        load_processed_lines(spark, medium_dir), *SERVICE_KEYS
    )
    detected_pdf = detect_unrecorded_mergers(
        services_df, recorded_df.limit(0), directory_df
    ).toPandas()
    likely_pdf = detected_pdf[detected_pdf.verdict == "likely_merger"]
    matched_pdf = pd.merge(
        likely_pdf, recorded_df.toPandas(), on="old_code", suffixes=("", "_recorded")
    )
    assert len(matched_pdf) >= recorded_df.count() / 4
    assert (
        matched_pdf.successor_code == matched_pdf.successor_code_recorded
    ).mean() >= 0.8
    assert detected_pdf.confidence.dropna().between(0, 1).all()

    unrecorded = collect_by_key(
        mergers.unrecorded_merger_detection(spark, medium_dir), "old_code"
    )
    assert (
        unrecorded
        and not unrecorded.keys() & collect_by_key(recorded_df, "old_code").keys()
    )


def test_successor_resolution_handles_long_chains_and_cycles(spark):
    edges = [(f"C{n}", f"C{n + 1}", month(n)) for n in range(300)]
    edges += [(f"L{n}", f"L{(n + 1) % 77}", month(0)) for n in range(77)]
    successors = collect_by_key(
        resolve_final_successors(
            create_df(spark, edges, INPUT_SCHEMAS["provider_mergers"])
        ),
        "old_code",
    )
    assert all(
        successors[f"C{n}"][1:] == ("resolved", "C300", 300 - n, month(299))
        for n in range(300)
    )
    assert all(successors[f"L{n}"][1:] == ("loop", None, None, None) for n in range(77))
