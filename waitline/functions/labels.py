"""Performance, size and risk labels used in reports.

The performance and size labels are also available as SQL strings for use in the published views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.settings import RISK_MODEL, STANDARD, RiskModel, Standard

UNSCORED = "UNSCORED"


def performance_status_sql(pct_col: str, standard: Standard = STANDARD) -> str:
    """Return a SQL expression that classifies a rounded 18-week rate against the standard."""
    return (
        f"CASE WHEN {pct_col} >= {standard.target_pct}D THEN 'MEETS TARGET' "
        f"WHEN {pct_col} >= {standard.close_pct}D THEN 'CLOSE TO TARGET' ELSE 'BELOW TARGET' END"
    )


def size_band_sql(waiting_col: str) -> str:
    """Return a SQL expression that assigns a waiting list to a size band."""
    return (
        f"CASE WHEN {waiting_col} >= 50000 THEN 'LARGE (50k+)' "
        f"WHEN {waiting_col} >= 20000 THEN 'MEDIUM (20-50k)' ELSE 'SMALL (<20k)' END"
    )


def performance_status(pct_col: str, standard: Standard = STANDARD) -> Column:
    """Classify a rounded 18-week rate against the standard."""
    return F.expr(performance_status_sql(pct_col, standard))


def size_band(waiting_col: str) -> Column:
    """Assign a waiting list to a size band."""
    return F.expr(size_band_sql(waiting_col))


def risk_band(score_col: str, model: RiskModel = RISK_MODEL) -> Column:
    """Assign a composite score to a risk band. Upper bounds are inclusive; a null score returns null."""
    return F.expr(
        f"CASE WHEN {score_col} <= {model.low_up_to}D THEN 'LOW' "
        f"WHEN {score_col} <= {model.medium_up_to}D THEN 'MEDIUM' "
        f"WHEN {score_col} IS NOT NULL THEN 'HIGH' END"
    )
