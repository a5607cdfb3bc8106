"""End-to-end tests for the batch jobs: output tables, incremental writes, and recovery after failure."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests import slow_csv
from tests.helpers import (
    assert_same_rows,
    list_files_by_partition,
    make_raw_line,
    run_reference_sql_as_pandas,
    run_reference_sql,
    create_raw_df,
    get_rewritten_partitions,
    fail_after_moves,
    collect_sorted_tuples,
    write_lines_parquet,
)
from tests.test_extracts import LANDING_FILES, read_archived_files, write_files
from waitline.__main__ import output_result, parse_arguments, run_command
from waitline.operators.cleaning import process
from waitline.operators.risk import risk_history
from waitline.operators.rollups import provider_monthly
from waitline.plans import monthly, reissues
from waitline.plans.ingest import overwrite_raw_table
from waitline.plans.publishing import publish_views
from waitline.plans.scoring import (
    build_risk_history,
    refresh_risk_history,
    score_providers,
)
from waitline.plans.transform import (
    ReplayReport,
    UnreadablePeriodError,
    replay_quarantine,
    transform,
)
from waitline.queries import loading, risk
from waitline.schemas import TOTAL_COLUMNS
from waitline.sources.inputs import get_input_path, read_input
from waitline.sources.warehouse import Warehouse

RUN_DATE = date(2024, 5, 31)


def make_reissued_lines(file_month, issue_day, *totals):
    period = f"2024-{file_month:02d}"
    file_name = f"RTT_2024_{file_month:02d}.csv"
    issued_at = datetime(2024, 5, issue_day)
    return [
        make_raw_line(
            f"P{n}", period, total, source_file=file_name, issued_at=issued_at
        )
        for n, total in enumerate(totals)
    ]


@pytest.fixture(scope="module")
def unpacked_dir(medium_dir, tmp_path_factory):
    """Return a data directory whose raw table holds the sample extract files, as read by the reference parser."""
    data_dir = tmp_path_factory.mktemp("unpacked")
    write_lines_parquet(
        data_dir / "rtt_raw.parquet",
        slow_csv.parse_raw_lines(read_archived_files(medium_dir)),
    )
    (data_dir / "provider_mergers.parquet").write_bytes(
        Path(get_input_path(medium_dir, "provider_mergers")).read_bytes()
    )
    return data_dir


def test_monthly_run_writes_all_tables_and_returns_high_risk_providers(
    spark, medium_dir, unpacked_dir, tmp_path
):
    result_df = loading.monthly_run(spark, medium_dir, tmp_path, horizon=3)
    assert_same_rows(result_df, run_reference_sql(unpacked_dir, "high_risk_providers"))
    assert_same_rows(
        spark.table("trust_risk_scores"),
        run_reference_sql(unpacked_dir, "build_risk_table"),
    )
    assert_same_rows(
        spark.table("v_recovery_progress"),
        run_reference_sql(unpacked_dir, "recovery_progress"),
    )
    assert spark.sql("SELECT count(`Sender Remark`) FROM rtt_processed").first()[0] > 0
    for table_name in ("forecast_waiting_list", "forecast_rtt_rate"):
        assert (
            spark.read.parquet(str(tmp_path / table_name)).where("is_future").count()
            == 3
        )


def test_files_to_processed_matches_reference_and_is_idempotent(
    spark, medium_dir, unpacked_dir, tmp_path
):
    loading.files_to_processed(spark, medium_dir, tmp_path)
    group_keys = ["source_file", "period_date"]
    totals_pdf = (
        loading.files_to_processed(spark, medium_dir, tmp_path)
        .toPandas()
        .sort_values(group_keys)
    )
    groups = run_reference_sql_as_pandas(unpacked_dir, "build_processed").groupby(
        group_keys, dropna=False
    )
    assert totals_pdf.row_count.tolist() == groups.size().tolist()
    assert totals_pdf.provider_count.tolist() == groups.provider_code.nunique().tolist()
    expected_sums = groups[
        [*TOTAL_COLUMNS, "meets_92_standard", "is_pre_merger_code"]
    ].sum()
    assert (
        totals_pdf.iloc[:, 4:].to_numpy().tolist() == expected_sums.to_numpy().tolist()
    )


def test_interrupted_run_resumes_unless_inputs_changed(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = write_files(tmp_path / "landing", LANDING_FILES)
    executed_stages = []
    failing_stages = {"score_providers"}

    def make_stage_spy(name):
        stage = getattr(monthly, name)

        def run_stage(*args, **kwargs):
            if name in failing_stages:
                raise KeyboardInterrupt
            executed_stages.append(name)
            return stage(*args, **kwargs)

        return run_stage

    for name in ("ingest", "transform", "score_providers", "forecast_nation"):
        monkeypatch.setattr(monthly, name, make_stage_spy(name))

    with pytest.raises(KeyboardInterrupt):
        monthly.run_monthly_pipeline(warehouse, landing_dir)
    write_files(
        tmp_path / "landing",
        {"RTT_2023_01_again.csv": LANDING_FILES["RTT_2023_01.csv"]},
    )
    with pytest.raises(KeyboardInterrupt):
        monthly.run_monthly_pipeline(warehouse, landing_dir)
    failing_stages.clear()
    monthly.run_monthly_pipeline(warehouse, landing_dir)

    assert executed_stages == [
        "ingest",
        "transform",
        "ingest",
        "transform",
        "score_providers",
        "forecast_nation",
    ]
    assert collect_sorted_tuples(
        warehouse.spark.table("v_trust_rtt_latest"), "trust_code", "total_waiting"
    ) == [("D", 800)]


def test_cli_runs_each_stage_from_previous_stage_output(warehouse, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", LANDING_FILES)
    write_lines_parquet(
        tmp_path / "offers.parquet",
        [{"row_id": 9, **make_reissued_lines(3, 1, 4321)[0]}],
    )
    for command in (
        ["ingest", landing_dir],
        ["load-months", str(tmp_path / "offers.parquet"), "--run-date", "2024-05-01"],
        ["transform", "--strict"],
        ["score"],
        ["forecast", "--horizon", "2"],
        ["sql", "SELECT sum(total_waiting) FROM v_national_rtt_trend"],
    ):
        run_command(
            parse_arguments(["--warehouse", warehouse.root, *command]), warehouse
        )
    assert str(100 + 300 + 400 + 4321) in capsys.readouterr().out
    assert warehouse.table("forecast_rtt_rate").read().count() == 4 + 2


def test_unparseable_periods_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    raw_df = create_raw_df(
        spark, [make_raw_line(), make_raw_line(period="TBC"), make_raw_line("Q1")]
    )
    dry_run_result = transform(warehouse, raw_df, save=False)
    assert (
        dry_run_result.rows_read,
        dry_run_result.rows_kept,
        dry_run_result.unreadable_periods,
    ) == (3, 1, 1)
    assert not Path(warehouse.root).exists()

    transform(warehouse, raw_df)
    assert collect_sorted_tuples(
        warehouse.table("rtt_quarantine").read(), "row_id"
    ) == [(2,), (3,)]
    with pytest.raises(UnreadablePeriodError, match="TBC"):
        transform(warehouse, raw_df.where("row_id > 1"), strict=True)
    assert collect_sorted_tuples(warehouse.table("rtt_processed").read(), "row_id") == [
        (1,)
    ]


def test_transform_accepts_custom_period_format(spark, warehouse):
    raw_df = create_raw_df(spark, [make_raw_line(period="03.2021")])
    result = transform(
        warehouse, raw_df, save=False, strict=True, period_formats=["MM.yyyy"]
    )
    assert collect_sorted_tuples(result.processed, "period_date") == [
        (date(2021, 3, 1),)
    ]


@pytest.mark.parametrize("database", [None, "default"])
def test_published_views_reflect_rebuilt_tables(spark, warehouse, database):
    reader_session = spark.newSession() if database else spark

    def rebuild(lines):
        transform(warehouse, create_raw_df(spark, lines))
        score_providers(warehouse)

    rebuild([make_raw_line("A", "May 2023", 100)])
    assert publish_views(warehouse, database=database) == publish_views(
        warehouse, database=database
    )
    assert collect_sorted_tuples(
        reader_session.table("v_trust_rtt_latest"), "trust_code", "risk_band"
    ) == [("A", None)]
    rebuild(
        [make_raw_line("B", "May 2023", 100), make_raw_line("B", "June 2023", 70, 60)]
    )
    assert collect_sorted_tuples(
        reader_session.table("v_high_risk_trusts"), "trust_code", "total_waiting"
    ) == [("B", 70)]


def test_load_months_writes_only_affected_partitions(spark, warehouse):
    raw_table = warehouse.table("rtt_raw")
    overwrite_raw_table(
        warehouse,
        create_raw_df(
            spark,
            [
                make_raw_line(total=1),
                make_raw_line(total=2, source_file="RTT_2020_01.csv"),
            ],
        ),
    )
    reissued_lines = (
        make_reissued_lines(1, 1, 10, 11)
        + make_reissued_lines(2, 1, 20, 21)
        + make_reissued_lines(2, 2, 22)
        + make_reissued_lines(4, 1, 40)
    )
    reissues_df = create_raw_df(spark, reissued_lines, "rtt_reissues")

    def run_load(**kwargs):
        files_before = list_files_by_partition(raw_table)
        report = reissues.load_months(
            warehouse, reissues_df.union(reissues_df), RUN_DATE, months=3, **kwargs
        )
        return (
            report,
            get_rewritten_partitions(files_before, list_files_by_partition(raw_table)),
            sorted(
                int(n)
                for n, in collect_sorted_tuples(raw_table.read(), "total_waiting")
            ),
        )

    january, february, march = (f"RTT_2024_0{n}.csv" for n in (1, 2, 3))
    assert run_load() == (
        reissues.LoadReport([february], [january], [march]),
        ["file_month=2024_02"],
        [1, 2, 22],
    )
    assert run_load() == (
        reissues.LoadReport([], [january, february], [march]),
        [],
        [1, 2, 22],
    )
    for _ in range(2):
        assert run_load(force=True)[1:] == (
            ["file_month=2024_01", "file_month=2024_02"],
            [2, 10, 11, 22],
        )


def test_interrupted_initial_load_completes_on_retry(spark, warehouse, monkeypatch):
    reissues_df = create_raw_df(
        spark,
        make_reissued_lines(2, 1, 5) + make_reissued_lines(3, 1, 6),
        "rtt_reissues",
    )
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patcher, 1)
        reissues.load_months(warehouse, reissues_df, RUN_DATE)
    reissues.load_months(warehouse, reissues_df, RUN_DATE)
    assert collect_sorted_tuples(
        warehouse.table("rtt_raw").read(), "total_waiting", "from_reissue"
    ) == [("5", True), ("6", True)]


def test_reissue_upsert_is_idempotent_and_order_independent(
    spark, warehouse, awkward_dir
):
    cells_table = warehouse.table("rtt_cells")
    reissues_df = read_input(spark, awkward_dir, "rtt_reissues")
    reissues.build_cells(warehouse, read_input(spark, awkward_dir, "rtt_raw"))
    files_before = list_files_by_partition(cells_table)
    for batch_filter in (
        "day(issued_at) > 3",
        "day(issued_at) <= 3",
        "day(issued_at) IN (3, 4)",
    ):
        reissues.upsert_issues_into_cells(warehouse, reissues_df.where(batch_filter))
    assert_same_rows(
        cells_table.read(), run_reference_sql(awkward_dir, "upsert_revised_cells")
    )
    assert (
        len(
            get_rewritten_partitions(files_before, list_files_by_partition(cells_table))
        )
        == process(reissues_df).select("period_date").distinct().count()
    )


def test_incremental_risk_history_refresh_matches_full_rebuild(
    spark, small_dir, tmp_path
):
    risk.rescore_after_reissue(spark, small_dir, tmp_path)
    reloaded_df = process(
        spark.createDataFrame(run_reference_sql(small_dir, "force_reload_months")).drop(
            "from_reissue"
        )
    )
    warehouse = Warehouse.open(spark, tmp_path)
    assert_same_rows(
        warehouse.table("rtt_processed").read().select(reloaded_df.columns), reloaded_df
    )
    assert_same_rows(
        warehouse.table("risk_history").read(),
        risk_history(provider_monthly(reloaded_df)),
    )


def test_risk_history_refresh_reads_only_changed_partitions(spark, warehouse):
    transform(
        warehouse,
        create_raw_df(
            spark,
            [make_raw_line(period=f"2024-0{n}", total=100 * n) for n in (1, 2, 3)],
        ),
    )
    build_risk_history(warehouse)
    rows_before = collect_sorted_tuples(warehouse.table("risk_history").read())
    # Corrupt the January partition so that any attempt to read it fails.
    for file in Path(warehouse.table("rtt_processed").path).glob(
        "period_date=2024-01-01/*.parquet"
    ):
        file.write_bytes(b"not Parquet")
    assert refresh_risk_history(warehouse, [date(2024, 2, 1)]).isEmpty()
    assert collect_sorted_tuples(warehouse.table("risk_history").read()) == rows_before


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    periods = ["May 2023", " 1 MARCH 2021 ", "01 March 2021", "winter 2021", "May 2023"]
    periods += ["001 March 2021", "1 Mar 2021", "31 April 2021", "Winter 0000", "TBC"]
    raw_df = create_raw_df(
        spark,
        [
            *(make_raw_line(period=period) for period in periods),
            make_raw_line("Q1", "Winter 2021"),
        ],
    )
    formats = loading.EXTRA_PERIOD_FORMATS
    transform(warehouse, raw_df)
    for move_count in (1, 4):
        with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
            fail_after_moves(patcher, move_count)
            replay_quarantine(warehouse, formats)
    assert replay_quarantine(warehouse, formats) == ReplayReport(
        recovered=3, still_unreadable=5
    )
    assert replay_quarantine(warehouse, formats) == ReplayReport(
        recovered=0, still_unreadable=5
    )
    rebuilt_df = transform(
        warehouse, raw_df, save=False, period_formats=formats
    ).processed
    assert_same_rows(warehouse.table("rtt_processed").read(), rebuilt_df)
    assert collect_sorted_tuples(
        warehouse.table("rtt_quarantine").read().where("row_id = 11"), "drop_reason"
    ) == [("regional_total",)]


def test_monthly_run_accepts_extra_period_formats(warehouse, tmp_path):
    header = b"Period,Provider Org Code,Treatment Function Code,Total Waiting,Gt18Weeks"
    content = header + b"\n1 March 2021,A,100,50,40\n1 April 2021,A,100,60,50"
    landing_dir = write_files(tmp_path / "landing", {"RTT_1.csv": content})
    command = [
        "monthly",
        landing_dir,
        "--period-format",
        "d MMMM yyyy",
        "--output",
        str(tmp_path / "list"),
    ]
    run_command(parse_arguments(["--warehouse", warehouse.root, *command]), warehouse)
    assert collect_sorted_tuples(
        warehouse.spark.read.parquet(str(tmp_path / "list")),
        "trust_code",
        "total_waiting",
    ) == [("A", 60)]


def test_printed_result_is_not_truncated(spark, capsys):
    output_result(spark.range(500).selectExpr("id", "repeat('x', 200) AS remark"), None)
    assert capsys.readouterr().out.splitlines() == [
        "id,remark",
        *(f"{n},{'x' * 200}" for n in range(500)),
    ]


def test_integer_overflow_is_reported_without_failing_the_pipeline(spark, warehouse):
    raw_df = create_raw_df(
        spark,
        [
            make_raw_line(total=2**63 - 1, over_18=-5),
            make_raw_line(),
            make_raw_line(period="May 2023"),
        ],
    )
    assert transform(warehouse, raw_df).overflowing_lines == 1
    score_providers(warehouse)
    publish_views(warehouse)
    assert collect_sorted_tuples(
        spark.table("v_national_rtt_trend"), "period_year", "total_waiting"
    ) == [(2023, 100), (2024, None)]
