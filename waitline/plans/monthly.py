"""Monthly pipeline that builds warehouse tables, forecasts and views from the landing folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from waitline.plans.forecasts import forecast_nation
from waitline.plans.ingest import ingest
from waitline.plans.publishing import publish_views
from waitline.plans.scoring import score_providers
from waitline.plans.transform import transform
from waitline.settings import HORIZON_MONTHS
from waitline.sources.inputs import get_known_mergers
from waitline.sources.landing import list_files
from waitline.sources.storage import read_json, write_json
from waitline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_monthly_pipeline(
    warehouse: Warehouse,
    landing: str,
    horizon: int = HORIZON_MONTHS,
    mergers: DataFrame | None = None,
    period_formats: Sequence[str] = (),
) -> DataFrame:
    """Run every stage, publish the views and return the intervention list.

    Each stage reads only persisted upstream output, so it can also run independently. An interrupted
    run resumes after its last completed stage, unless the files, mergers, horizon or additional
    ``period_formats`` have changed since the checkpoint.
    """
    spark = warehouse.spark
    mergers = get_known_mergers(spark) if mergers is None else mergers
    stages = {
        "ingest": lambda: ingest(warehouse, landing),
        "transform": lambda: transform(
            warehouse, mergers=mergers, period_formats=period_formats
        ),
        "score": lambda: score_providers(warehouse),
        "forecast": lambda: forecast_nation(warehouse, horizon),
    }
    listing = list_files(spark, landing).select("file_path", "modified_at")
    input_fingerprint = [
        str(landing),
        _compute_checksum(listing),
        _compute_checksum(mergers),
        horizon,
        list(period_formats),
    ]

    checkpoint_path = warehouse.progress_path("monthly_run.json")
    checkpoint = read_json(spark, checkpoint_path)
    completed_stages = (
        checkpoint["finished"]
        if checkpoint and checkpoint["inputs"] == input_fingerprint
        else []
    )
    write_json(
        spark,
        checkpoint_path,
        {"inputs": input_fingerprint, "finished": completed_stages},
    )
    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("Stage %s was finished before the stop", name)
            continue
        run_stage()
        completed_stages.append(name)
        write_json(
            spark,
            checkpoint_path,
            {"inputs": input_fingerprint, "finished": completed_stages},
        )

    publish_views(warehouse)
    write_json(spark, checkpoint_path, None)
    return spark.table("v_high_risk_trusts")


def _compute_checksum(df: DataFrame) -> list[int]:
    return list(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
