"""Test period and count parsing, row-level measures, merger flags and row filters."""

from datetime import date

from pyspark.sql import functions as F

from tests.helpers import create_df, make_raw_line, create_raw_df, collect_sorted_tuples
from waitline.functions.counts import parse_count
from waitline.functions.labels import performance_status, risk_band, size_band
from waitline.functions.numbers import clip, rounded_percent
from waitline.functions.periods import parse_period
from waitline.operators import cleaning
from waitline.settings import Standard
from waitline.sources.inputs import get_known_mergers

COUNT_SCHEMA = "total_waiting long, over_18_weeks long, over_52_weeks long"


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over the column ``value`` and return a mapping of each input to its result."""
    return dict(
        create_df(spark, [(value,) for value in values], f"value {data_type}")
        .select("value", expression)
        .collect()
    )


def test_parse_period_accepts_all_supported_formats(spark):
    expected = {
        "April 2023": date(2023, 4, 1),
        "Apr 2023": date(2023, 4, 1),
        "\tSEPTEMBER 2021\u00a0": date(2021, 9, 1),
        " may 2021\n": date(2021, 5, 1),
        "02/06/2021": date(2021, 6, 2),
        "2/6/2021": date(2021, 6, 2),
        "06/30/2021": date(2021, 6, 30),
        "29/02/2020": date(2020, 2, 29),
        "2021-03-31": date(2021, 3, 31),
        "2021-03": date(2021, 3, 1),
    }
    assert evaluate_expression(spark, parse_period("value"), expected) == expected


def test_parse_period_returns_null_for_malformed_input(spark):
    invalid_periods = [
        "TBC",
        "31/02/2021",
        "Sept 2021",
        "May  2021",
        "May 21",
        "May  202",
        "May +202",
        "May 0000",
        "May 20211",
    ]
    invalid_periods += [
        "2021-3-1",
        "2021-13",
        "2021",
        "2021-03-01T00",
        "1/3/21",
        "May ２０２１",
        "Mayday 2021",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, parse_period("value"), invalid_periods
    ) == dict.fromkeys(invalid_periods)


def test_parse_period_accepts_additional_formats(spark):
    parsed = evaluate_expression(
        spark, parse_period("value", ["dd.MM.yyyy"]), [" 02.06.2021", "June 2021"]
    )
    assert list(parsed.values()) == [date(2021, 6, 2), date(2021, 6, 1)]


def test_with_period_adds_date_year_and_month(spark):
    period_df = cleaning.with_period(
        create_raw_df(spark, [make_raw_line(period="April 2023")])
    )
    assert collect_sorted_tuples(
        period_df, "period_date", "period_year", "period_month"
    ) == [(date(2023, 4, 1), 2023, 4)]


def test_parse_count_handles_dirty_input(spark):
    expected = {
        "*": 0,
        "**": 0,
        "1*": 10,
        " 7 ": 7,
        "7\u00a0": 7,
        "007": 7,
        "+7": 7,
        "12.7": 12,
        "-5": -5,
        "-2.5": -2,
    }
    expected |= {
        "1.20E+03": 1200,
        "5.": 5,
        ".5": 0,
        "1e-999999999": 0,
        str(2**63 - 1): 2**63 - 1,
        "1.15e2": 115,
    }
    expected |= {"6." + "9" * 30: 6, str(-(2**63)): -(2**63)}
    invalid_counts = [
        "1,234",
        "<5",
        "5d",
        "5f",
        "0x10",
        "inf",
        "NaN",
        "1e400",
        str(2**63),
    ]
    invalid_counts += ["１２", "1 2", "-", ".", "", None]
    expected |= dict.fromkeys(invalid_counts)
    assert evaluate_expression(spark, parse_count("value"), expected) == expected


def test_with_clean_counts_defaults_invalid_counts_to_zero_and_is_idempotent(spark):
    cleaned_df = cleaning.with_clean_counts(
        create_df(spark, [("*",), ("n/k",), (None,), ("1050",)], "total_waiting string")
    )
    assert cleaned_df.dtypes == [("total_waiting", "bigint")]
    assert (
        collect_sorted_tuples(cleaned_df)
        == collect_sorted_tuples(cleaning.with_clean_counts(cleaned_df))
        == [(0,), (0,), (0,), (1050,)]
    )


def test_with_measures_computes_row_level_measures(spark):
    expected = {
        (1000, 200, 10): (800, 80.0, False, 1.0),
        (1050, 180, 8): (870, 82.86, False, 0.76),
        (100_000, 8_004, 0): (91_996, 92.0, True, 0.0),
        (10, 15, 20): (-5, -50.0, False, 200.0),
        (0, 0, 0): (0, None, False, None),
        (-4, 0, 0): (-4, None, False, None),
    }
    measures_df = cleaning.with_measures(create_df(spark, expected, COUNT_SCHEMA))
    assert {row[:3]: row[3:] for row in measures_df.collect()} == expected


def test_target_percentage_is_configurable(spark):
    counts_df = create_df(spark, [(100, 20, 0)], COUNT_SCHEMA)
    assert (
        cleaning.with_measures(counts_df, Standard(target_pct=80))
        .first()
        .meets_92_standard
    )


def test_rows_round_half_to_even_and_totals_round_half_away_from_zero(spark):
    measures_df = cleaning.with_measures(create_df(spark, [(800, 0, 1)], COUNT_SCHEMA))
    assert collect_sorted_tuples(
        measures_df, "pct_over_52wk", rounded_percent("over_52_weeks", "total_waiting")
    ) == [(0.12, 0.13)]


def test_retired_codes_are_flagged_even_after_their_merger(spark):
    raw_df = create_raw_df(
        spark,
        [make_raw_line(code, "April 2023") for code in ("RDD", "RJ1", "RNJ", None)],
    )
    flagged_df = cleaning.add_merger_flags(raw_df, get_known_mergers(spark))
    assert {row.provider_code: row[-2:] for row in flagged_df.collect()} == {
        "RDD": (True, "RDE"),
        "RJ1": (False, None),
        "RNJ": (False, None),
        None: (False, None),
    }


def test_each_row_is_kept_or_dropped_with_first_matching_reason(spark):
    cases = [
        (make_raw_line("RQW"), None),
        (make_raw_line("q99"), None),
        (make_raw_line(" Q99"), None),
        (make_raw_line(period=None), None),
        (make_raw_line(period=" "), None),
        (make_raw_line(None, "TBC"), "unreadable_period"),
        (make_raw_line(None, total="*"), "no_provider"),
        (make_raw_line("Q99", total=0), "regional_total"),
        (make_raw_line(total="*"), "no_waiting"),
        (make_raw_line(total=-3), "no_waiting"),
    ]
    raw_df = create_raw_df(spark, [row for row, _ in cases])
    valid_df = cleaning.process(raw_df).select("row_id", F.lit(None).cast("string"))
    combined_df = valid_df.union(
        cleaning.get_dropped_lines(raw_df).select("row_id", "drop_reason")
    )
    assert [reason for _, reason in sorted(combined_df.collect())] == [
        reason for _, reason in cases
    ]


def test_label_boundaries(spark):
    risk_bands = {
        0.0: "LOW",
        40.0: "LOW",
        40.01: "MEDIUM",
        70.0: "MEDIUM",
        70.01: "HIGH",
        None: None,
    }
    statuses = {
        92.0: "MEETS TARGET",
        91.99: "CLOSE TO TARGET",
        75.0: "CLOSE TO TARGET",
        74.99: "BELOW TARGET",
    }
    size_bands = {
        50_000: "LARGE (50k+)",
        49_999: "MEDIUM (20-50k)",
        20_000: "MEDIUM (20-50k)",
        19_999: "SMALL (<20k)",
    }
    assert (
        evaluate_expression(spark, risk_band("value"), risk_bands, "double")
        == risk_bands
    )
    assert (
        evaluate_expression(spark, performance_status("value"), statuses, "double")
        == statuses
    )
    assert (
        evaluate_expression(spark, size_band("value"), size_bands, "long") == size_bands
    )


def test_clip_preserves_null(spark):
    expected = {-1.0: 0.0, 3.0: 3.0, 50.0: 40.0, None: None}
    assert (
        evaluate_expression(spark, clip("value", 0.0, 40.0), expected, "double")
        == expected
    )
