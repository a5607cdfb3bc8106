"""Helpers for building small test inputs and comparing results."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from waitline.queries.sql import render_sql
from waitline.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from waitline.sources import storage


def month(number):
    """Return the first day of the month ``number`` months after January 2018."""
    return date(2018 + number // 12, number % 12 + 1, 1)


def make_raw_line(
    provider="A", period="January 2024", total=100, over_18=10, over_52=1, **overrides
):
    """Build one raw input line without a row_id."""
    raw_values = {
        "total_waiting": total,
        "over_18_weeks": over_18,
        "over_52_weeks": over_52,
        "period": period,
    }
    return {
        "provider_code": provider,
        "provider_name": f"Hospital {provider}",
        "specialty_code": "100",
        "specialty_name": "Surgery",
        "rtt_part": "Still waiting",
        "source_file": "RTT_2024_01.csv",
        **{
            name: None if value is None else str(value)
            for name, value in raw_values.items()
        },
        **overrides,
    }


def assign_row_ids(lines, start=1):
    """Return the lines with sequential row_ids, preserving any that are already set."""
    return [{"row_id": row_id, **line} for row_id, line in enumerate(lines, start)]


def create_df(spark, rows, schema):
    """Create a small DataFrame from tuples or dicts, using Arrow so that no Python worker is needed."""
    empty_df = spark.read.schema(schema).parquet()
    records = [
        row if isinstance(row, dict) else dict(zip(empty_df.columns, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, empty_df.limit(0).toArrow().schema)
    return spark.createDataFrame(table, empty_df.schema)


def create_raw_df(spark, lines, table="rtt_raw"):
    return create_df(spark, assign_row_ids(lines), INPUT_SCHEMAS[table])


def write_lines_parquet(path, lines):
    """Write raw or reissued lines to a single Parquet file."""
    fields = [
        (name, pa.int64() if name == "row_id" else pa.string()) for name in RAW_COLUMNS
    ]
    if lines and "issued_at" in lines[0]:
        fields.append(("issued_at", pa.timestamp("us")))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(lines, pa.schema(fields)), path)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_by_key(df, key="provider_code"):
    return {row[key]: row for row in df.collect()}


def run_reference_sql(data_dir, name):
    """Run the named reference query in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(render_sql(name)).to_arrow_table()


def run_reference_sql_as_pandas(data_dir, name) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow tables have the same columns and rows, within floating-point tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def list_files_by_partition(table):
    """Map each partition directory of a table to its Parquet file names. Every write produces new file names."""
    partition_dirs = (path for path in Path(table.path).iterdir() if path.is_dir())
    return {
        partition_dir.name: sorted(
            file.name for file in partition_dir.glob("*.parquet")
        )
        for partition_dir in partition_dirs
    }


def fail_after_moves(monkeypatch, count):
    """Simulate an interruption of a table's next commit after ``count`` successful moves."""
    allowed_moves = iter(range(count))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        storage.move(*args)

    monkeypatch.setattr("waitline.sources.tables.move", move_or_interrupt)


def get_rewritten_partitions(before, after):
    """Return the partition directories that differ between two results of :func:`list_files_by_partition`."""
    return sorted(
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    )


def _sort_key(row):
    exact_values = [
        (value is None, value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return repr(exact_values), repr(row)


def _is_close(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
