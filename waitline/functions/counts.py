"""Parse pathway counts from inconsistently formatted source strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.functions.text import WHITESPACE_PATTERN

# The publisher replaces counts below five with this marker.
SUPPRESSION_MARKER = "*"
MAX_SUPPRESSED_COUNT = 4

_DECIMAL_PATTERN = rf"\A{WHITESPACE_PATTERN}*([+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){WHITESPACE_PATTERN}*\z"


def parse_count(column: str) -> Column:
    """Parse a count string as a bigint, truncating toward zero. Return null if it is invalid.

    Each suppression marker is replaced with the digit 0. The result must be a decimal number within
    the 64-bit range; a sign, a fraction, an exponent and surrounding whitespace are allowed.
    """
    text_sql = f"cast(`{column}` AS STRING)"
    zero_filled_sql = f"replace({text_sql}, '{SUPPRESSION_MARKER}', '0')"
    number_sql = f"regexp_extract({zero_filled_sql}, r'{_DECIMAL_PATTERN}')"
    truncated_sql = rf"regexp_replace({number_sql}, r'\.\d*\z', '.0')"
    # The double cast only guards against extreme exponents; the decimal cast preserves all 19 digits.
    return F.expr(rf"""
        CASE WHEN {text_sql} = '{SUPPRESSION_MARKER}' THEN 0L
             WHEN {text_sql} RLIKE r'\A\d{{1,18}}\z' THEN cast({text_sql} AS BIGINT)
             WHEN {zero_filled_sql} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
             WHEN abs(cast({number_sql} AS DOUBLE)) < 1 THEN 0L
             ELSE try_cast(try_cast({truncated_sql} AS DECIMAL(38, 19)) AS BIGINT)
        END""")


def clean_count(column: str) -> Column:
    """Parse a count with :func:`parse_count`, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(parse_count(column), F.lit(0))


def is_suppressed(column: str) -> Column:
    """Check whether the trimmed count string is a single suppression marker."""
    return F.expr(f"trim(`{column}`) <=> '{SUPPRESSION_MARKER}'")
