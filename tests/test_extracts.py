"""Tests for validating and loading CSV extracts. The malformed files here are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest

from tests import slow_csv
from tests.helpers import (
    collect_by_key,
    create_df,
    run_reference_sql_as_pandas,
    collect_sorted_tuples,
    write_lines_parquet,
)
from waitline.operators import extra_columns, extracts
from waitline.operators.blocks import split_files_into_blocks, group_lines_into_blocks
from waitline.plans.ingest import (
    IngestReport,
    NoLoadableFilesError,
    ingest,
    load_named_files,
    recover_ignored_files,
)
from waitline.plans.scoring import score_providers
from waitline.plans.transform import transform
from waitline.queries import loading, streams
from waitline.schemas import HEADER_COLUMNS, LINE_COLUMNS
from waitline.sources.inputs import get_input_path
from waitline.sources.landing import read_large_file_lines, add_byte_count
from waitline.sources.scratch import stage_to_parquet

KEY_HEADERS = "Period,Provider Org Code,Total Waiting"
LANDING_FILES = {
    "RTT_2019_01.csv": f"\ufeff{KEY_HEADERS},Gt 18 Weeks,Gt 52 Weeks\r\nJanuary 2019,007,100,10,*\r\n".encode(),
    "RTT_2021_01.csv": f' >=52 Weeks\t,">=18 Weeks",{KEY_HEADERS}\n\n  \n2,20,January 2021,"B, ""the""\nsecond",NA'.encode(),
    "RTT_2022_01 [+100%].csv": f"{KEY_HEADERS},Gt 18 Weeks,>=52 Weeks\nJanuary 2022, C ,300,30,3\n".encode(),
    "RTT_2023_01.csv": f"{KEY_HEADERS},Gt18Weeks,Gt52Weeks,Remark\nJanuary 2023,D,400,40,4,late\nJanuary 2023,E\n".encode(),
    "RTT_header_only.csv": KEY_HEADERS.encode(),
    "RTT_zero bytes+%.csv": b"",
    "RTT_blank.csv": "\ufeff \r\n\n ".encode(),
    "RTT_latin.csv": f"{KEY_HEADERS}\nJanuary 2023,É,1\n".encode("latin-1"),
    "RTT_cut.csv": f'{KEY_HEADERS}\nJanuary 2023,F,1\nJanuary 2023,"G'.encode(),
    "RTT_wide.csv": f"{KEY_HEADERS}\nJanuary 2023,H,1\nJanuary 2023,I,1,234\n".encode(),
    "rtt_lower.csv": f"{KEY_HEADERS}\nJanuary 2023,J,1\n".encode(),
    "RTT_old/RTT_2018_01.csv": f"{KEY_HEADERS}\nJanuary 2018,K,1\n".encode(),
}


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_archived_files(data_dir):
    table = pq.read_table(get_input_path(data_dir, "extract_files")).to_pydict()
    return dict(zip(table["file_path"], table["content"]))


def generate_random_files(count, max_tokens):
    rng = random.Random(count)
    tokens = ['"', '""', '"x"', ',"', ",", "\n", "\n", "\r\n", "\r"]
    tokens += [" ", "\t", "a", "é", "𝒵", "\\", "NA", "\x85", "\0"]
    headers = [
        "",
        f"{KEY_HEADERS}\n",
        f'\n\n\n {KEY_HEADERS},Period,"x\n\n\ny",x,x,\r\n',
    ]
    headers += [f"Gt18Weeks,{KEY_HEADERS},Gt 18 Weeks,>=18 Weeks\n"]
    return {
        f"RTT_{i}.csv": (
            rng.choice(headers) + "".join(rng.choices(tokens, k=i % max_tokens))
        ).encode()
        for i in range(count)
    }


def create_blocks_df(spark, files, records_per_block, single_block_bytes=20):
    files_df = add_byte_count(
        create_df(spark, files.items(), "file_path string, content binary")
    )
    return split_files_into_blocks(files_df, records_per_block, single_block_bytes)


def get_extra_values(lines):
    """Return sorted (file, record number, header, value) tuples for the reference parser's non-null extra values."""
    values = (
        (line["source_file"], line["record_no"], *entry)
        for line in lines
        for entry in line["extra"].items()
    )
    return sorted(value for value in values if value[-1] is not None)


def assert_load_matches_reference(blocks_df, files):
    parsed_df = stage_to_parquet(extracts.parse_blocks(blocks_df))
    expected = slow_csv.parse_raw_lines(files)
    audit_df = extracts.audit_files(parsed_df)
    assert sorted(collect_sorted_tuples(audit_df, *extracts.AUDIT_COLUMNS)) == sorted(
        slow_csv.audit_files(files)
    )
    loaded_df = extracts.extract_lines(
        parsed_df,
        extra_columns.assign_column_names(extracts.count_extra_headers(audit_df)),
    )
    columns = ["source_file", "record_no", *HEADER_COLUMNS.values()]
    assert sorted(collect_sorted_tuples(loaded_df, *columns)) == [
        tuple(line[name] for name in columns) for line in expected
    ]
    assert sorted(
        collect_sorted_tuples(
            extra_columns.unpivot_extra_columns(loaded_df, *columns[:2])
        )
    ) == get_extra_values(expected)


@pytest.fixture
def few_columns(monkeypatch):
    """Cap extra columns at five so the remaining random headers overflow into the shared map column."""
    monkeypatch.setattr(extra_columns, "MAX_EXTRA_COLUMNS", 5)


@pytest.mark.parametrize("large_file_bytes", [10, 10_000])
def test_ingest_loads_mixed_files_into_one_raw_table(
    warehouse, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr("waitline.sources.landing.LARGE_FILE_BYTES", large_file_bytes)
    report = ingest(warehouse, write_files(tmp_path / "landing zone", LANDING_FILES))

    assert report == IngestReport(
        files_loaded=5, files_rejected=5, files_ignored=2, records_loaded=5
    )
    raw_df = warehouse.spark.read.parquet(warehouse.table("rtt_raw").path).orderBy(
        "source_file", "record_no"
    )
    actual_df = raw_df.select(
        "record_no",
        "provider_code",
        "total_waiting",
        "over_18_weeks",
        "over_52_weeks",
        "Remark",
    )
    assert actual_df.collect() == [
        (1, "007", "100", "10", "*", None),
        (1, 'B, "the"\nsecond', None, "20", "2", None),
        (1, " C ", "300", "30", None, None),
        (1, "D", "400", "40", "4", "late"),
        (2, "E", None, None, None, None),
    ]
    assert dict(
        collect_sorted_tuples(
            warehouse.table("rejected_files").read(), "file_path", "reason"
        )
    ) == {
        "RTT_zero bytes+%.csv": "empty",
        "RTT_blank.csv": "empty",
        "RTT_latin.csv": "bad_encoding",
        "RTT_cut.csv": "malformed",
        "RTT_wide.csv": "malformed",
    }
    mixed_schema_row = collect_by_key(
        extracts.build_header_report(warehouse.table("file_audit").read()), "file_path"
    )["RTT_2022_01 [+100%].csv"]
    assert (
        mixed_schema_row.schema_version,
        mixed_schema_row.extra_columns,
        mixed_schema_row.is_complete,
    ) == ("V1", ">=52 Weeks", False)
    assert mixed_schema_row.missing_columns.startswith("Gt52Weeks|Provider Org Name|")


@pytest.mark.parametrize(
    ("names", "message"),
    [
        ([], "is named"),
        (["rtt_lower.csv"], "is named"),
        (["RTT_cut.csv"], "can be read"),
    ],
)
def test_ingest_raises_when_no_file_is_loadable(warehouse, tmp_path, names, message):
    with pytest.raises(NoLoadableFilesError, match=message):
        ingest(
            warehouse,
            write_files(
                tmp_path / "landing", {name: LANDING_FILES[name] for name in names}
            ),
        )
    assert not warehouse.table("rtt_raw").is_ready()


def test_ingest_raises_when_folder_is_missing(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest(warehouse, tmp_path / "nowhere")


@pytest.mark.parametrize("records_per_block", [2, 1000])
def test_parsing_random_text_matches_reference(spark, few_columns, records_per_block):
    files = {**generate_random_files(1500, 30), **LANDING_FILES}
    assert_load_matches_reference(
        create_blocks_df(spark, files, records_per_block), files
    )


@pytest.mark.parametrize("records_per_block", [1, 3])
def test_parsing_files_split_across_partitions_matches_reference(
    spark, tmp_path, monkeypatch, few_columns, records_per_block
):
    monkeypatch.setattr("waitline.sources.landing.LARGE_FILE_BYTES", 0)
    files = {
        name: content + b"end"
        for name, content in generate_random_files(150, 50).items()
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    session.conf.set("spark.sql.files.maxPartitionNum", "16")
    lines_df = read_large_file_lines(session, write_files(tmp_path / "landing", files))
    assert_load_matches_reference(
        group_lines_into_blocks(lines_df, records_per_block), files
    )


def test_long_fields_and_files_are_not_truncated(spark):
    remark = '"' + 'a ""long"", broken\r\nremark ' * 5_000 + '"'
    body = (
        f"{KEY_HEADERS}\n"
        + "".join(f"May 2023,P{i},{i}\n" for i in range(5_000))
        + f"May 2023,{remark},1\n"
    )
    files = {
        "RTT_long.csv": body.encode(),
        "RTT_long_then_wide.csv": (body + "a,b,c,d").encode(),
    }
    assert_load_matches_reference(create_blocks_df(spark, files, 700), files)


def test_sample_file_audit_and_load_match_reference(spark, medium_dir):
    files = read_archived_files(medium_dir)
    assert sorted(
        collect_sorted_tuples(loading.extract_file_audit(spark, medium_dir))
    ) == sorted(slow_csv.audit_files(files))
    expected = [
        tuple(line[name] for name in LINE_COLUMNS)
        for line in slow_csv.parse_raw_lines(files)
    ]
    assert sorted(
        collect_sorted_tuples(loading.ingest_extract_files(spark, medium_dir)), key=repr
    ) == sorted(expected, key=repr)


def test_sample_schema_report_matches_reference(spark, medium_dir):
    expected = []
    for path, content in read_archived_files(medium_dir).items():
        if records := slow_csv.classify_file(path, content)[1]:
            version, headers = slow_csv.normalize_headers(records[0])
            missing = sorted(set(HEADER_COLUMNS) - set(headers))
            extra = sorted(set(headers) - set(HEADER_COLUMNS))
            expected.append(
                (path, version, "|".join(missing), "|".join(extra), not missing)
            )
    assert sorted(
        collect_sorted_tuples(loading.extract_schema_report(spark, medium_dir))
    ) == sorted(expected)


def test_streaming_ingest_log_matches_file_audit(spark, medium_dir):
    audit = slow_csv.audit_files(read_archived_files(medium_dir))
    expected = [
        (path, status, record_count or 0)
        for path, status, _, record_count, _ in audit
        if status != "ignored"
    ]
    ingest_log_df = streams.stream_extract_ingest(spark, medium_dir)
    assert sorted(
        collect_sorted_tuples(ingest_log_df, "file_path", "status", "raw_rows")
    ) == sorted(expected)


def test_extra_columns_with_colliding_names_are_preserved(warehouse, tmp_path):
    headers = ["Remark", "remark", "period", "PERIOD_DATE", "a.b`", "", "age"]
    files = {
        "RTT_1.csv": f"{KEY_HEADERS},{','.join(headers)}\nMay 2023,A,5,0,1,2,3,4,5,6".encode()
    }
    ingest(
        warehouse,
        write_files(
            tmp_path / "landing",
            {**files, "RTT_2.csv": f"{KEY_HEADERS}\nJune 2023,A,6".encode()},
        ),
    )
    transform(warehouse)
    column_mapping = dict(
        collect_sorted_tuples(
            warehouse.table("extra_columns").read(), "column_name", "stored_as"
        )
    )
    stored_names = [
        "Remark",
        "remark (2)",
        "period (2)",
        "PERIOD_DATE (2)",
        "a_b_",
        "unnamed",
        "age",
    ]
    assert column_mapping == dict(zip(headers, stored_names))
    processed_df = warehouse.spark.read.parquet(warehouse.table("rtt_processed").path)
    assert set(collect_sorted_tuples(processed_df, "period", *stored_names)) == {
        ("May 2023", *"0123456"),
        ("June 2023", *[None] * 7),
    }
    assert collect_sorted_tuples(score_providers(warehouse), "total_waiting") == [(6,)]


def test_sample_extra_values_match_reference(spark, medium_dir, tmp_path):
    lines = slow_csv.parse_raw_lines(read_archived_files(medium_dir))
    write_lines_parquet(tmp_path / "rtt_raw.parquet", lines)
    valid_row_ids = set(run_reference_sql_as_pandas(tmp_path, "kept_lines").row_id)
    actual = collect_sorted_tuples(
        loading.extra_source_columns(spark, medium_dir),
        "source_file",
        "record_no",
        "column_name",
        "value",
    )
    assert actual and sorted(actual) == get_extra_values(
        line for line in lines if line["row_id"] in valid_row_ids
    )


def test_load_named_files_accepts_any_file_name(warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {**LANDING_FILES, ".hidden.tmp": LANDING_FILES["RTT_2019_01.csv"]},
    )
    file_names = [
        "rtt_lower.csv",
        "RTT_old/RTT_2018_01.csv",
        ".hidden.tmp",
        "RTT_cut.csv",
        "RTT_zero bytes+%.csv",
    ]
    lines_df, report = load_named_files(warehouse, landing_dir, file_names)
    assert set(collect_sorted_tuples(lines_df, "source_file", "provider_code")) == set(
        zip(file_names, ["J", "K", "007"])
    )
    assert report == IngestReport(
        files_loaded=3, files_rejected=2, files_ignored=0, records_loaded=3
    )
    assert collect_sorted_tuples(
        warehouse.table("named_rejected_files").read(), "reason"
    ) == [("empty",), ("malformed",)]
    assert collect_sorted_tuples(
        load_named_files(warehouse, landing_dir, ".hidden.tmp")[0], "over_18_weeks"
    ) == [("10",)]


def test_sample_ignored_file_recovery_matches_reference(spark, medium_dir):
    def get_values(line):
        return tuple(line[name] for name in HEADER_COLUMNS.values())

    files = read_archived_files(medium_dir)
    loaded_values = set(map(get_values, slow_csv.parse_raw_lines(files)))
    expected = [
        (path, line["record_no"], *get_values(line), get_values(line) in loaded_values)
        for path, status, *_ in sorted(slow_csv.audit_files(files))
        if status == "ignored"
        for line in slow_csv.parse_raw_lines({"RTT_.csv": files[path]})
    ]
    assert (
        expected
        and sorted(
            collect_sorted_tuples(loading.recover_stray_files(spark, medium_dir))
        )
        == expected
    )


def test_already_held_flags_only_exact_duplicates_of_extract_lines(warehouse, tmp_path):
    ignored_content = f"{KEY_HEADERS}\nMay 2023,A,\n\nMay 2023,a,\nMay 2023,,A".encode()
    files = {
        "RTT_1.csv": f"{KEY_HEADERS}\nMay 2023,A,NA".encode(),
        "x/notes.txt": ignored_content,
        "y/notes.txt": ignored_content,
    }
    recovered_df = recover_ignored_files(
        warehouse, write_files(tmp_path / "landing", files)
    )
    expected = [
        (f"{folder}/notes.txt", record_no, record_no == 1)
        for folder in "xy"
        for record_no in (1, 2, 3)
    ]
    assert (
        collect_sorted_tuples(recovered_df, "source_file", "record_no", "already_held")
        == expected
    )
