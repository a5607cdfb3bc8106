"""Generate a small synthetic dataset covering every edge case the input tables allow."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_raw_line, month, assign_row_ids, write_lines_parquet

PROVIDER_CODES = [
    "A",
    "B",
    "a",
    " A",
    "",
    "É",
    "𝒵",
    "ｚ",
    "q1",
    "Q1",
    "Q2",
    None,
    "OLD",
    "NEW",
    "TWIN1",
    "TWIN2",
]
SPECIALTIES = [
    ("012", "Eye Care"),
    ("12", "Day Care"),
    ("999", "Unlisted"),
    (None, None),
    ("012", "EYE  care"),
]
EDGE_CASE_COUNTS = [
    "*",
    " * ",
    "**",
    "1*",
    None,
    "",
    "0",
    "-5",
    "12.7",
    "1,234",
    "1.20E+03",
    "5d",
    "inf",
    "7\t",
    "9\u00a0",
]
PERIOD_FORMATS = [
    "%B %Y",
    "%b %Y",
    " %B %Y ",
    "%d/%m/%Y",
    "%Y-%m-%d",
    "%Y-%m",
    "%m/28/%Y",
]
LAST_MONTH = 72
MISSING_MONTH = 66


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    raw_lines = [
        line
        for month_index in range(34, LAST_MONTH + 1)
        if month_index != MISSING_MONTH
        for line in _generate_monthly_lines(rng, month_index)
    ]
    raw_lines += [
        make_raw_line("UNDATED", None),
        make_raw_line("ONCE", "May 2022"),
        make_raw_line("A", source_file="odd/name=1.csv"),
    ]
    raw_lines += [
        make_raw_line("B", source_file=name)
        for name in ("", "RTT_2023_13.csv", "RTT_2024_01.csv ", "RTT_2024_02_S1.csv")
    ]
    rng.shuffle(raw_lines)
    write_lines_parquet(
        data_dir / "rtt_raw.parquet",
        [{**line, "row_id": (i - 99) * 50_021} for i, line in enumerate(raw_lines)],
    )

    reissues = [
        (58, 1),
        (MISSING_MONTH, 2),
        (71, 5),
        (72, 3),
        (72, 5),
        (73, 4),
        (73, 6),
    ]
    reissued_lines = assign_row_ids(
        [
            {**line, "issued_at": datetime(2024, 4, day)}
            for month_index, day in reissues
            for line in _generate_monthly_lines(rng, month_index)
        ]
    )
    reissued_lines += rng.sample(reissued_lines, 40)
    rng.shuffle(reissued_lines)
    write_lines_parquet(data_dir / "rtt_reissues.parquet", reissued_lines)

    other_tables = {
        "provider_mergers": _generate_mergers(),
        "provider_directory": _generate_provider_directory(rng),
        "planner_forecasts": _generate_forecasts(rng),
        "specialty_codes": [
            {
                "specialty_code": "012",
                "specialty_name": "Eye Care",
                "specialty_group": "Surgical",
            },
            {
                "specialty_code": "12",
                "specialty_name": "Day Unit",
                "specialty_group": "Other",
            },
        ],
    }
    for name, rows in other_tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_monthly_lines(rng, month_index):
    """Generate one month of raw lines. HOT is a skewed key with a third of the rows; TWIN1 and TWIN2 always tie."""
    file_name = month(month_index).strftime("RTT_%Y_%m.csv")
    lines = [
        make_raw_line(
            tied_provider, month(month_index), 60_000, 4_800, 5, source_file=file_name
        )
        for tied_provider in ("TWIN1", "TWIN2")
    ]
    reporting_providers = [
        code
        for code in PROVIDER_CODES[:-2]
        if rng.random() < 0.93 and (code != "OLD" or month_index < 60)
    ]
    for provider in reporting_providers * 3 + ["HOT"] * 20:
        code, specialty = rng.choice(SPECIALTIES)
        total = rng.choice([25, 100, 100, 800, rng.randrange(1, 30_000)])
        counts = [
            total,
            round(total * rng.choice([0.01, 0.08, 0.25, 0.9, 1.2])),
            rng.choice([0, 1, 5, 5, 40]),
        ]
        counts = [
            rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.08 else count
            for count in counts
        ]
        period = month(month_index - (rng.random() < 0.03) * 7).strftime(
            rng.choice(PERIOD_FORMATS[: 6 + month_index % 2])
        )
        if rng.random() < 0.01:
            period = rng.choice([None, "", " ", "TBC", "31/02/2021"])
        line = make_raw_line(
            provider,
            period,
            *counts,
            specialty_code=code,
            specialty_name=specialty,
            source_file=file_name,
        )
        line["provider_name"] = rng.choice(
            [line["provider_name"]] * 3 + [None, f"Site {month_index // 9 % 2}"]
        )
        line["rtt_part"] = rng.choice([line["rtt_part"]] * 4 + [None, "All stages"])
        lines += [line] * rng.choice([1] * 15 + [2])
    return lines


def _generate_mergers():
    edges = [("OLD", "NEW"), ("a", "NEW"), ("NEW", "C0"), ("X", "A")]
    edges += [("B", "B"), ("É", "ｚ"), ("ｚ", "É"), ("q1", "É")]
    edges += [(f"C{step}", f"C{step + 1}") for step in range(9)]
    return [
        {
            "old_code": old_code,
            "successor_code": successor_code,
            "effective_date": month(55 + i // 2 % 5) + timedelta(days=i % 2 * 14),
        }
        for i, (old_code, successor_code) in enumerate(edges)
    ]


def _generate_provider_directory(rng):
    dates = [
        None,
        date(2001, 1, 1),
        month(45),
        month(45) + timedelta(days=1),
        month(46) - timedelta(days=1),
        month(60),
    ]
    return [
        {
            "record_id": record_id,
            "provider_code": rng.choice([*PROVIDER_CODES, *["HOT"] * 8]),
            "provider_name": rng.choice([None, "Listed name"]),
            "provider_type": rng.choice([None, "clinic", "teaching"]),
            "region_code": rng.choice([None, "Q1", "Q3", "unknown"]),
            "valid_from": rng.choice(dates),
            "valid_to": rng.choice([*dates, None, None]),
        }
        for record_id in rng.sample(range(1000), 70)
    ]


def _generate_forecasts(rng):
    values = [None, math.nan, math.inf, 0.0, 50.0, 92.0, 92.0, 1234.5, 60_000.0]
    return [
        {
            "forecast_id": i // 6,
            "provider_code": rng.choice(PROVIDER_CODES),
            "metric": rng.choice(["waiting_list", "rtt_rate", "rtt_rate", None]),
            "issued_on": rng.choice([None, month(64) + timedelta(days=20), month(70)]),
            "ds": rng.choice([None, *map(month, range(65, 75))]),
            **{
                column: rng.choice(values)
                for column in ("yhat", "yhat_lower", "yhat_upper")
            },
        }
        for i in range(600)
    ]
