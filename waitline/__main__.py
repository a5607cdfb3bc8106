"""Command-line interface. Run with ``python -m waitline`` or pass this file to ``spark-submit``."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from waitline.plans.forecasts import forecast_nation
from waitline.plans.ingest import ingest, load_named_files
from waitline.plans.monthly import run_monthly_pipeline
from waitline.plans.publishing import publish_views
from waitline.plans.reissues import load_months
from waitline.plans.scoring import score_providers
from waitline.plans.transform import replay_quarantine, transform
from waitline.schemas import INPUT_SCHEMAS
from waitline.session import build_session
from waitline.settings import HORIZON_MONTHS
from waitline.sources.warehouse import Warehouse
from waitline.streaming.extracts import start_landing_stream


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(
        prog="waitline", description="Hospital waiting-list analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    monthly_parser = subparsers.add_parser(
        "monthly", help="run every stage and give the intervention list"
    )
    ingest_parser = subparsers.add_parser(
        "ingest", help="rebuild the raw table from the landing folder"
    )
    watch_parser = subparsers.add_parser("watch", help="load extracts as they land")
    load_months_parser = subparsers.add_parser(
        "load-months", help="add recently published months to the raw table"
    )
    transform_parser = subparsers.add_parser(
        "transform", help="rebuild the processed table from the raw table"
    )
    replay_parser = subparsers.add_parser(
        "replay", help="recover quarantined lines with further period formats"
    )
    read_files_parser = subparsers.add_parser(
        "read-files", help="give the lines of files of any name, without storing them"
    )
    subparsers.add_parser(
        "score", help="rebuild the risk table from the processed table"
    )
    forecast_parser = subparsers.add_parser(
        "forecast", help="rebuild the national forecasts from the processed table"
    )
    publish_parser = subparsers.add_parser(
        "publish", help="create the views in a database of the catalog"
    )
    sql_parser = subparsers.add_parser(
        "sql", help="query the published tables and views"
    )

    for subparser in (monthly_parser, ingest_parser, watch_parser, read_files_parser):
        subparser.add_argument(
            "landing", help="folder of RTT_*.csv files, or a .parquet archive of one"
        )
    for subparser in (monthly_parser, transform_parser, replay_parser):
        subparser.add_argument(
            "--mergers", help="Parquet merger map; by default the built-in one"
        )
        subparser.add_argument(
            "--period-format",
            action="append",
            default=[],
            help="a further format, such as 'd MMMM yyyy'; repeatable",
        )
    for subparser in (monthly_parser, sql_parser, read_files_parser):
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to as Parquet, instead of printing it",
        )
    for subparser in (monthly_parser, forecast_parser):
        subparser.add_argument(
            "--horizon", type=int, default=HORIZON_MONTHS, help="months to forecast"
        )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    load_months_parser.add_argument(
        "offers", help="Parquet table of the publisher's issues"
    )
    load_months_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    load_months_parser.add_argument("--months", type=int, default=12)
    load_months_parser.add_argument(
        "--force", action="store_true", help="replace held months too"
    )
    transform_parser.add_argument(
        "--strict", action="store_true", help="stop on an unreadable period"
    )
    read_files_parser.add_argument("names", nargs="+", help="paths within the folder")
    publish_parser.add_argument("database")
    sql_parser.add_argument("statement")
    return parser.parse_args(argv)


def run_command(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Run the parsed subcommand against the warehouse."""

    def read_optional_input(path: str | None, table_name: str) -> DataFrame | None:
        return (
            warehouse.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
            if path
            else None
        )

    match args.command:
        case "monthly":
            mergers_df = read_optional_input(args.mergers, "provider_mergers")
            at_risk_df = run_monthly_pipeline(
                warehouse, args.landing, args.horizon, mergers_df, args.period_format
            )
            output_result(at_risk_df, args.output)
        case "ingest":
            ingest(warehouse, args.landing)
        case "watch":
            start_landing_stream(
                warehouse, args.landing, every=args.every
            ).awaitTermination()
        case "load-months":
            reissues_df = read_optional_input(args.offers, "rtt_reissues")
            load_months(warehouse, reissues_df, args.run_date, args.months, args.force)
        case "transform":
            mergers_df = read_optional_input(args.mergers, "provider_mergers")
            transform(
                warehouse,
                mergers=mergers_df,
                strict=args.strict,
                period_formats=args.period_format,
            )
        case "replay":
            replay_quarantine(
                warehouse,
                args.period_format,
                read_optional_input(args.mergers, "provider_mergers"),
            )
        case "read-files":
            output_result(
                load_named_files(warehouse, args.landing, args.names)[0], args.output
            )
        case "score":
            score_providers(warehouse)
        case "forecast":
            forecast_nation(warehouse, args.horizon)
        case "publish":
            publish_views(warehouse, database=args.database)
        case "sql":
            publish_views(warehouse)
            output_result(warehouse.spark.sql(args.statement), args.output)


def output_result(result_df: DataFrame, output_dir: str | None) -> None:
    """Write the full result to a new Parquet directory if given, else to stdout as CSV, one partition at a time."""
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result_df.columns)
        writer.writerows(result_df.toLocalIterator())


def main() -> None:
    """Run the command given on the command line."""
    args = parse_arguments()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("waitline").setLevel(logging.INFO)
    with build_session() as spark:
        run_command(args, Warehouse.open(spark, args.warehouse))


if __name__ == "__main__":
    main()
