"""Split CSV text into records and fields.

Spark's CSV source binds columns by position, silently pads or truncates malformed records and
replaces invalid bytes, so it can neither align files by their own headers nor validate them. This
module parses with regular expressions instead. Repeated groups use possessive quantifiers, so
matching runs in linear time and even very long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'

# A quote opens a quoted field only at the start of a field. An unclosed field consumes the remaining text.
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+|"|\r(?!\n))++'
)
_BLANK_LINES_PATTERN = r"(?: *+\r?\n)*+(?! *+\z)"
_NEXT_RECORD_PATTERN = rf"{_BLANK_LINES_PATTERN}({_RECORD_PATTERN})(?:\r?\n)?+"


def extract_first_record(text: str) -> Column:
    """Return the first CSV record, or an empty string if the text contains only blank lines."""
    return F.regexp_extract(text, rf"\A{_NEXT_RECORD_PATTERN}", 1)


def first_record_length(text: Column) -> Column:
    """Return the number of characters up to and including the first record's line terminator."""
    return F.length(F.regexp_extract(text, rf"\A{_NEXT_RECORD_PATTERN}", 0))


def split_records(text: str) -> Column:
    """Split CSV text into records, dropping blank lines and record terminators."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_NEXT_RECORD_PATTERN}"), 1)


def split_blocks(text: str, records_per_block: int) -> Column:
    """Split CSV text at record boundaries into blocks that can be parsed independently."""
    block_pattern = F.lit(rf"\G(?:{_NEXT_RECORD_PATTERN}){{1,{records_per_block}}}+")
    fits_single_block = _count_occurrences(F.col(text), "\n") < records_per_block
    return F.when(fits_single_block, F.array(text)).otherwise(
        F.regexp_extract_all(text, block_pattern, 0)
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the CSV text contains an unclosed quoted field."""
    closed_quotes_pattern = (
        rf'\A(?:[^"]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,\n])")*+\z'
    )
    return text.contains('"') & ~text.rlike(closed_quotes_pattern)


def split_fields(record: Column) -> Column:
    """Split a record into field values, unquoting them but otherwise leaving them unchanged."""
    unquoted_fields = F.transform(_extract_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _extract_raw_fields(record: Column) -> Column:
    field_pattern = F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*)')
    return F.regexp_extract_all(F.concat(F.lit(","), record), field_pattern, 1)


def _unquote(field: Column) -> Column:
    quoted_field_pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped_content = F.replace(
        F.regexp_extract(field, quoted_field_pattern, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(field, quoted_field_pattern, 2)
    between_quotes = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(~between_quotes.contains('"'), between_quotes)
        .otherwise(F.concat(unescaped_content, trailing_text))
    )
