"""Report parameters: the waiting-time standard, the risk model and the forecast model."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Standard:
    """The waiting-time standard, as a percentage of pathways that have waited at most 18 weeks."""

    target_pct: float = 92.0
    close_pct: float = 75.0
    deadline_months: int = 14


@dataclass(frozen=True)
class RiskModel:
    """Maximum points for each risk score component, and the upper bounds of the risk bands."""

    standard: Standard = Standard()
    performance_points: float = 40.0
    backlog_points: float = 30.0
    long_wait_points: float = 20.0
    growth_points: float = 10.0
    low_up_to: float = 40.0
    medium_up_to: float = 70.0


# Dates on which the pandemic changed waiting-list trends.
PANDEMIC_CHANGEPOINTS = (
    date(2020, 3, 1),
    date(2020, 7, 1),
    date(2021, 1, 1),
    date(2021, 4, 1),
    date(2022, 1, 1),
)


@dataclass(frozen=True)
class ForecastModel:
    """Trend changepoints and the scales of the zero-centred priors on the coefficients."""

    changepoints: tuple[date, ...] = PANDEMIC_CHANGEPOINTS
    changepoint_prior: float = 0.05
    trend_prior: float = 5.0
    seasonal_prior: float = 10.0
    min_seasonal_months: int = 24


STANDARD = Standard()
RISK_MODEL = RiskModel()
FORECAST_MODEL = ForecastModel()

HORIZON_MONTHS = 6
INTERVAL_WIDTH = 0.95
PUBLICATION_LAG_MONTHS = 2
WINTER_MONTHS = (10, 11, 12, 1, 2, 3)

# Default mergers, used when no merger table is provided: (old code, successor code, effective date).
KNOWN_MERGERS = (
    ("RQW", "RNJ", date(2021, 4, 1)),
    ("RDD", "RDE", date(2021, 4, 1)),
    ("RAJ", "RDE", date(2021, 4, 1)),
    ("RP9", "RQ3", date(2022, 10, 1)),
)
