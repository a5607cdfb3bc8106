"""Helpers for calendar-month arithmetic and monthly file names."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from waitline.settings import WINTER_MONTHS

_YEAR_MONTH_PATTERN = r"(?!0000)\d{4}_(?:0[1-9]|1[0-2])"


def month_index(column: str) -> Column:
    """Convert a date to a sequential month index, so that differences are in calendar months."""
    return F.expr(f"year(`{column}`) * 12 + month(`{column}`)")


def calendar_month_window(*keys: str, month: str = "month") -> WindowSpec:
    """Return a window partitioned by ``keys`` whose range frames are measured in calendar months."""
    return Window.partitionBy(*keys).orderBy(month_index(month))


def lag_months(column: str, months: int, window: WindowSpec) -> Column:
    """Return the column's value exactly ``months`` months earlier, or null if that month has no row."""
    return F.max(column).over(window.rangeBetween(-months, -months))


def is_winter(date_col: Column | str) -> Column:
    """Check whether a date falls in the six winter-pressure months."""
    return F.month(date_col).isin(*WINTER_MONTHS)


def monthly_file_name(month: Column | str) -> Column:
    """Return the publisher's file name for a month: ``RTT_YYYY_MM.csv``."""
    return F.date_format(month, "'RTT_'yyyy_MM'.csv'")


def parse_file_month(column: str) -> Column:
    """Parse the month start date from a monthly file name. Return null for any other name."""
    is_monthly_file = F.col(column).rlike(rf"\ARTT_{_YEAR_MONTH_PATTERN}\.csv\z")
    return F.when(is_monthly_file, F.to_date(F.substring(column, 5, 7), "yyyy_MM"))


def file_month_label(column: str) -> Column:
    """Extract ``YYYY_MM`` from the name of a monthly file or per-sender part file, defaulting to ``other``."""
    has_month = F.col(column).rlike(rf"\ARTT_{_YEAR_MONTH_PATTERN}")
    return F.when(has_month, F.substring(column, 5, 7)).otherwise("other")
