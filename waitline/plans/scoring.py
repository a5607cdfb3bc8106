"""Jobs that build the risk tables and the breach model from the processed table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.operators import breach_model, risk
from waitline.operators.rollups import max_subquery, provider_monthly
from waitline.settings import RISK_MODEL, RiskModel
from waitline.sources.scratch import materialize
from waitline.sources.splits import small_tasks
from waitline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def score_providers(
    warehouse: Warehouse, save: bool = True, model: RiskModel = RISK_MODEL
) -> DataFrame:
    """Compute provider risk scores from ``rtt_processed``; with ``save``, overwrite ``trust_risk_scores``."""
    scores = risk.build_risk_table(warehouse.table("rtt_processed").read(), model)
    scores = (
        warehouse.table("trust_risk_scores").overwrite(scores).read()
        if save
        else materialize(scores)
    )
    log.info(
        "Scored %d of %d providers",
        *scores.selectExpr("count(risk_band)", "count(*)").first()
    )
    return scores


def build_risk_history(warehouse: Warehouse, model: RiskModel = RISK_MODEL) -> None:
    """Rebuild ``risk_history`` from ``rtt_processed``."""
    monthly = provider_monthly(warehouse.table("rtt_processed").read())
    with small_tasks(monthly):
        warehouse.table("risk_history").overwrite(risk.risk_history(monthly, model))


def refresh_risk_history(
    warehouse: Warehouse, months: Collection[date], model: RiskModel = RISK_MODEL
) -> DataFrame:
    """Incrementally refresh ``risk_history`` for the changed months and return ``risk_changes``.

    Only those months are read from ``rtt_processed``, since the history stores the scoring inputs for the rest.
    Every month in which a metric changed, including growth, is reranked and rewritten, so the result
    matches a full rebuild with the same model.
    """
    history_table = warehouse.table("risk_history").finish_update()
    old_history = history_table.read()
    lines = (
        warehouse.table("rtt_processed")
        .read()
        .filter(F.trunc("period_date", "month").isin(list(months)))
    )
    input_columns = ["provider_code", "month", *risk.SCORE_INPUT_COLUMNS]
    is_changed = F.col("month").isin(list(months))
    unchanged = old_history.filter(~is_changed).selectExpr(
        *input_columns, "growth_pct AS old_growth"
    )
    monthly = (
        provider_monthly(lines)
        .select(*input_columns)
        .unionByName(unchanged, allowMissingColumns=True)
    )
    with small_tasks(monthly):
        metrics_with_old_growth = materialize(
            risk.compute_monthly_metrics(monthly, carried=["old_growth"])
        )
        metrics = metrics_with_old_growth.drop("old_growth")
        old_and_new_metrics = metrics.unionByName(
            old_history.select(*metrics.columns)
        ).filter(is_changed)
        unmatched = (
            old_and_new_metrics.groupBy(*metrics.columns).count().filter("count = 1")
        )
        growth_changes = metrics_with_old_growth.filter(~is_changed).filter(
            "growth_pct IS DISTINCT FROM old_growth"
        )
        stale_months = materialize(
            unmatched.select("month").union(growth_changes.select("month")).distinct()
        )

    def filter_to_stale_months(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(stale_months), "month", "left_semi")

    rescored = materialize(risk.score_months(filter_to_stale_months(metrics), model))
    changes_table = warehouse.table("risk_changes").overwrite(
        risk.diff_scores(filter_to_stale_months(old_history), rescored)
    )
    history_table.update(stale_months, lambda _: rescored)
    return changes_table.read()


def train_breach_model(
    warehouse: Warehouse, monthly: DataFrame, test_months: int = 12
) -> DataFrame:
    """Train and save ``breach_model``, and return its predictions for the last ``test_months`` months.

    To avoid label leakage, training uses only outcomes known by the first test month.
    """
    examples = materialize(breach_model.build_breach_examples(monthly))
    first_test_month = F.add_months(max_subquery(examples), 1 - test_months)
    training_examples = examples.filter(
        F.add_months("month", breach_model.LEAD_MONTHS) <= first_test_month
    )
    model = (
        warehouse.table("breach_model")
        .overwrite(breach_model.train(training_examples))
        .read()
    )
    return breach_model.predict(
        examples.filter(F.col("month") >= first_test_month), model
    )


def predict_breach_probabilities(warehouse: Warehouse, monthly: DataFrame) -> DataFrame:
    """Score monthly provider data, including unseen months, with the saved ``breach_model``."""
    return breach_model.predict(
        breach_model.build_breach_examples(monthly),
        warehouse.table("breach_model").read(),
    )
