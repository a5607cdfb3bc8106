"""Parse reporting periods, whose date format varies by sender."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.functions.text import WHITESPACE_PATTERN, strip_whitespace

_MONTH_NAMES = "January February March April May June July August September October November December".split()

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_NAME_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTH_NAMES)


def parse_period(column: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a period string as a date, or return null. Formats without a day default to day 1.

    Case and surrounding whitespace are ignored. Formats are tried in this order: ``March 2021``,
    ``Mar 2021``, day/month/year, month/day/year, ``2021-03-01`` and ``2021-03``, followed by
    ``extra_formats``, given as Spark datetime patterns.

    About 90% of rows match the first format exactly and take a fast path that avoids regex matching.
    """
    text_sql = f"`{column}`"
    month_name_regex, slash_date_regex, iso_date_regex = (
        rf"r'\A{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*\z'"
        for pattern in (
            rf"(?i)(?=(?:{_MONTH_NAME_PATTERN}) )(\w{{3}})\w* ({_YEAR_PATTERN})",
            rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})",
            rf"({_YEAR_PATTERN}-\d\d(?:-\d\d)?)",
        )
    )
    month_cases = " ".join(
        f"WHEN startswith({text_sql}, '{name} ') AND octet_length({text_sql}) = {len(name) + 5} THEN {number}"
        for number, name in enumerate(_MONTH_NAMES, start=1)
    )
    month_sql = f"CASE {month_cases} END"
    year_sql = f"try_cast(substring_index({text_sql}, ' ', -1) AS INT)"
    parsed_date = F.expr(f"""
        CASE WHEN {month_sql} IS NOT NULL AND {year_sql} >= 1000 THEN make_date({year_sql}, {month_sql}, 1)
             WHEN {text_sql} RLIKE {slash_date_regex} THEN coalesce(
                 try_cast(regexp_replace({text_sql}, {slash_date_regex}, '$3-$2-$1') AS DATE),
                 try_cast(regexp_replace({text_sql}, {slash_date_regex}, '$3-$1-$2') AS DATE))
             WHEN {text_sql} RLIKE {iso_date_regex} THEN try_cast(regexp_extract({text_sql}, {iso_date_regex}) AS DATE)
             WHEN {text_sql} RLIKE {month_name_regex} THEN try_to_date(regexp_replace({text_sql}, {month_name_regex}, '$1 $2'), 'MMM yyyy')
        END""")
    return F.coalesce(
        parsed_date,
        *(
            _parse_date_strict(strip_whitespace(F.col(column)), pattern)
            for pattern in extra_formats
        ),
    )


def _parse_date_strict(text: Column, pattern: str) -> Column:
    """Parse a date, rejecting signed years, year 0 and excess leading zeros in a day or month, which Spark accepts."""
    parsed_date = F.try_to_date(text, pattern)
    zero_padded_pattern = re.sub(
        r"'[^']*'|\b([dM])\b", lambda match: match[0] + (match[1] or ""), pattern
    )
    return F.when(
        (F.length(text) <= F.length(F.date_format(parsed_date, zero_padded_pattern)))
        & F.year(parsed_date).between(1, 9999),
        parsed_date,
    )
