"""String helpers for whitespace and case normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace. Spark's trim removes only U+0020, but senders also pad values with
# tabs and non-breaking spaces.
WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", ""
    )


def is_blank(column: str) -> Column:
    """Check whether the column is null, empty or only whitespace."""
    return F.expr(
        rf"`{column}` IS NULL OR `{column}` RLIKE r'\A{WHITESPACE_PATTERN}*\z'"
    )


def normalize_for_matching(column: str) -> Column:
    """Remove spaces and lowercase ASCII letters so that spelling variants can be compared."""
    return F.translate(column, ascii_uppercase + " ", ascii_lowercase)
