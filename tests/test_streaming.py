"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

import os
from datetime import date, datetime
from hashlib import md5
from pathlib import Path

import pytest

from tests import slow_csv
from tests.helpers import (
    list_files_by_partition,
    create_df,
    make_raw_line,
    assign_row_ids,
    get_rewritten_partitions,
    collect_sorted_tuples,
    write_lines_parquet,
)
from tests.test_extracts import LANDING_FILES, write_files
from waitline.plans.ingest import ingest
from waitline.plans.scoring import score_providers
from waitline.plans.transform import transform
from waitline.schemas import INPUT_SCHEMAS, LINE_COLUMNS
from waitline.sources.inputs import get_known_mergers, read_input_stream
from waitline.sources.warehouse import Warehouse
from waitline.streaming import extracts, lines, monitors
from waitline.streaming.running import replay_table

MARCH, APRIL, MAY, JUNE = (date(2023, month_number, 1) for month_number in (3, 4, 5, 6))


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash just after the sink write, forcing a batch replay."""
    (commits_dir,) = Path(warehouse.root).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes one input file and restarts a stream to process it.

    Each file gets an older modification time than all previous files. The previous
    micro-batch is always marked as uncommitted, so the stream replays it.
    """
    delivered_paths = []

    def deliver_lines(start_query, batch, table="rtt_raw"):
        if delivered_paths:
            delete_last_commit(warehouse)
        path = tmp_path / "feed" / f"{len(delivered_paths)}.parquet"
        write_lines_parquet(
            path, assign_row_ids(batch, start=100 * len(delivered_paths))
        )
        os.utime(path, (0, 1.6e9 - 1e7 * len(delivered_paths)))
        delivered_paths.append(path)
        start_query(read_input_stream(spark, path.parent, table)).awaitTermination()

    return deliver_lines


def test_processed_lines_are_appended_exactly_once(spark, warehouse, deliver):
    for batch in (
        [make_raw_line("RDD"), make_raw_line(period="TBC")],
        [make_raw_line("RDD"), make_raw_line(period=None), make_raw_line("Q1")],
    ):
        deliver(
            lambda raw_df: lines.start_line_processing(
                warehouse, raw_df, get_known_mergers(spark)
            ),
            batch,
        )
    processed_df, quarantine_df = (
        warehouse.table(name).read() for name in ("rtt_processed", "rtt_quarantine")
    )
    assert sorted(
        collect_sorted_tuples(processed_df, "row_id", "successor_org_code")
    ) == [(0, "RDE"), (100, "RDE"), (101, None)]
    assert sorted(collect_sorted_tuples(quarantine_df, "row_id", "drop_reason")) == [
        (1, "unreadable_period"),
        (102, "regional_total"),
    ]
    assert collect_sorted_tuples(score_providers(warehouse), "provider_code") == [
        ("A",),
        ("RDD",),
    ]


def test_national_totals_include_data_arriving_years_late(warehouse, deliver):
    for batch in (
        [make_raw_line(period=MAY), make_raw_line(period="May 2018")],
        [make_raw_line(period="31/05/2018", total=50)],
    ):
        deliver(lambda raw_df: monitors.start_national_totals(warehouse, raw_df), batch)
    totals_df = warehouse.table("national_totals").read()
    assert collect_sorted_tuples(totals_df, "month", "row_count", "total_waiting") == [
        (date(2018, 5, 1), 2, 150),
        (MAY, 1, 100),
    ]


def test_provider_board_updates_on_late_and_new_data(warehouse, deliver):
    def process_batch(*batch):
        deliver(
            lambda raw_df: monitors.start_provider_board(warehouse, raw_df), list(batch)
        )
        columns = (
            "latest_month",
            "total_waiting",
            "previous_month",
            "previous_status",
            "status_changed",
        )
        return collect_sorted_tuples(
            warehouse.table("provider_board").read().filter("provider_code = 'A'"),
            *columns,
        )

    assert process_batch(make_raw_line("A", MAY), make_raw_line("B", MAY)) == [
        (MAY, 100, None, None, False)
    ]
    assert process_batch(
        make_raw_line("A", MARCH, over_18=0), make_raw_line("A", MAY)
    ) == [(MAY, 200, MARCH, "MEETS TARGET", True)]
    assert process_batch(make_raw_line("A", MARCH, over_18=30)) == [
        (MAY, 200, MARCH, "CLOSE TO TARGET", False)
    ]
    assert process_batch(
        make_raw_line("A", JUNE, over_18=90), make_raw_line("A", APRIL)
    ) == [(JUNE, 100, MAY, "CLOSE TO TARGET", True)]
    assert warehouse.table("provider_board").read().count() == 2


def test_growth_alerts_are_inserted_updated_and_deleted(spark, warehouse, deliver):
    mergers_df = create_df(
        spark,
        [("X", "A", date(2023, 5, 15)), ("Y", "A", MAY)],
        INPUT_SCHEMAS["provider_mergers"],
    )

    def process_batch(*batch):
        deliver(
            lambda raw_df: monitors.start_growth_alerts(warehouse, raw_df, mergers_df),
            list(batch),
        )
        return collect_sorted_tuples(
            warehouse.table("growth_alerts").read().drop("growth_pct")
        )

    assert (
        process_batch(make_raw_line("A", MAY, 120), make_raw_line("A", MARCH, 10)) == []
    )
    assert process_batch(
        make_raw_line("A", APRIL, 100), make_raw_line("A", MARCH, 90)
    ) == [("A", MAY, 120, 100, True)]
    assert process_batch(make_raw_line("A", MAY, 5)) == [("A", MAY, 125, 100, True)]
    assert process_batch(make_raw_line("A", APRIL, 5)) == []


def test_keeps_only_latest_issue_per_source_file(warehouse, deliver):
    issues_table = warehouse.table("latest_issues")

    def process_batch(*batch):
        reissues = [
            make_raw_line(
                row_id=row_id,
                source_file=f"RTT_2024_01_{sender}.csv",
                issued_at=datetime(2024, 5, day),
            )
            for row_id, sender, day in batch
        ]
        deliver(
            lambda reissues_df: lines.start_latest_issues(warehouse, reissues_df),
            reissues,
            "rtt_reissues",
        )
        return sorted(row.row_id for row in issues_table.read().collect())

    assert process_batch((1, 1, 1), (2, 1, 1), (2, 1, 1), (9, 2, 1)) == [1, 2, 9]
    assert process_batch((4, 1, 2)) == [4, 9]
    files_before = list_files_by_partition(issues_table)
    assert process_batch((3, 1, 1), (4, 1, 2), (5, 1, 2)) == [4, 5, 9]
    assert len(files_before) == 2
    assert get_rewritten_partitions(
        files_before, list_files_by_partition(issues_table)
    ) == [f"issued_file=2024_01_{md5(b'RTT_2024_01_1.csv').hexdigest()}"]


def test_replay_table_splits_files_into_micro_batches(spark, warehouse, tmp_path):
    for file_index in range(5):
        write_lines_parquet(
            tmp_path / "rtt_raw.parquet" / f"{file_index}.parquet",
            assign_row_ids([make_raw_line(period=MAY)], start=file_index),
        )
    query = monitors.start_national_totals(
        warehouse, replay_table(spark, tmp_path, "rtt_raw", batches=3)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]
    assert collect_sorted_tuples(
        warehouse.table("national_totals").read(), "month", "total_waiting"
    ) == [(MAY, 500)]


def test_landing_stream_loads_each_file_exactly_once_regardless_of_size(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("waitline.sources.landing.LARGE_FILE_BYTES", 100)
    file_names = list(LANDING_FILES)
    for file_batch in (file_names[1::2], file_names[::2]):
        landing_dir = write_files(
            tmp_path / "landing", {name: LANDING_FILES[name] for name in file_batch}
        )
        extracts.start_landing_stream(warehouse, landing_dir).awaitTermination()
        delete_last_commit(warehouse)

    audit_rows = slow_csv.audit_files(LANDING_FILES)
    expected = [
        (path, status, count or 0)
        for path, status, _, count, _ in audit_rows
        if status != "ignored"
    ]
    ledger_df = extracts.build_file_ledger(warehouse)
    assert sorted(
        collect_sorted_tuples(ledger_df, "file_path", "status", "raw_rows")
    ) == sorted(expected)
    assert sum(row.total_waiting for row in ledger_df.collect()) == 800
    stored_rows = collect_sorted_tuples(
        warehouse.table("rtt_raw").read(), *LINE_COLUMNS
    )
    assert set(stored_rows) == {
        tuple(line[name] for name in LINE_COLUMNS)
        for line in slow_csv.parse_raw_lines(LANDING_FILES)
    }


def test_scores_are_independent_of_ingestion_mode_arrival_order_and_file_size(
    spark, tmp_path, monkeypatch
):
    header = "Period,Provider Org Code,Treatment Function Code,Total Waiting,Gt18Weeks"
    files = {
        "RTT_a.csv": f"{header}\nMay 2023,A,1,100,1",
        "RTT_b.csv": f"{header},Remark\nMay 2023,A,1,900,800,late",
    }

    def transform_and_score(warehouse):
        assert collect_sorted_tuples(
            transform(warehouse).processed, "total_waiting", "Remark"
        ) == [(100, None), (900, "late")]
        return collect_sorted_tuples(score_providers(warehouse))

    landing_dir = write_files(
        tmp_path / "landing", {name: text.encode() for name, text in files.items()}
    )
    ingest(batch_warehouse := Warehouse.open(spark, tmp_path / "rebuilt"), landing_dir)
    expected = transform_and_score(batch_warehouse)
    for large_file_bytes, arrival_order in (
        (10_000, sorted(files)),
        (100, sorted(files, reverse=True)),
    ):
        monkeypatch.setattr(
            "waitline.sources.landing.LARGE_FILE_BYTES", large_file_bytes
        )
        for file_index, name in enumerate(arrival_order):
            os.utime(Path(landing_dir, name), (0, 1.6e9 + file_index))
        stream_warehouse = Warehouse.open(
            spark, tmp_path / f"watched {large_file_bytes}"
        )
        extracts.start_landing_stream(
            stream_warehouse, landing_dir, files_per_batch=1
        ).awaitTermination()
        assert collect_sorted_tuples(
            stream_warehouse.table("file_audit").read(), "delivery", "file_path"
        ) == list(enumerate(arrival_order))
        assert transform_and_score(stream_warehouse) == expected
