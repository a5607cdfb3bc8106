"""Handling of extra columns that senders add to their extracts, such as remarks.

Each is stored as a separate string column, null for files that lack it. The original header is
kept in the column metadata, because the stored name may have to differ from it.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitline.schemas import DERIVED_COLUMNS, RAW_COLUMNS

# Caps the table width. Headers beyond this limit go into a single overflow map column, whose
# name is stored under the key None in every mapping of headers to stored names.
MAX_EXTRA_COLUMNS = 500
EXTRA_COLUMNS_FIELD = "further_columns"

_HEADER_METADATA_KEY = "source_header"


def assign_column_names(
    headers: DataFrame, known: Mapping[str | None, str] | None = None
) -> dict[str | None, str]:
    """Map each ``column_name`` to a stored name, extending the ``known`` mappings without changing them.

    The stored name is the header with SQL-unsafe characters replaced by ``_``. A case-insensitive
    collision with a built-in column or an earlier header gets a numeric suffix: ``Period (2)``.
    """
    names = dict(known or {})
    used_names = {
        name.lower()
        for name in (
            *RAW_COLUMNS,
            *DERIVED_COLUMNS,
            EXTRA_COLUMNS_FIELD,
            *names.values(),
        )
    }
    most_common = headers.orderBy(F.desc("file_count"), "column_name").take(
        MAX_EXTRA_COLUMNS + 1
    )
    for header in (
        row.column_name for row in most_common if row.column_name not in names
    ):
        if len(names) >= MAX_EXTRA_COLUMNS:
            return names | {None: EXTRA_COLUMNS_FIELD}
        sanitized = re.sub(r"[.`*\x00-\x1f]|^_metadata$", "_", header) or "unnamed"
        candidates = (
            sanitized if suffix == 1 else f"{sanitized} ({suffix})"
            for suffix in count(1)
        )
        names[header] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[header].lower())
    return names


def get_extra_column_names(schema: StructType) -> dict[str | None, str]:
    """Return the mapping of headers to stored names for a table's extra columns."""
    return {
        field.metadata[_HEADER_METADATA_KEY]: field.name
        for field in schema
        if _HEADER_METADATA_KEY in field.metadata
    }


def add_stored_names(headers: DataFrame, names: Mapping[str | None, str]) -> DataFrame:
    """Add ``stored_as``, the name of the column that stores each ``column_name``."""
    lookup = F.create_map(
        *(F.lit(text) for pair in names.items() if pair[0] is not None for text in pair)
    )
    stored_name = lookup.cast("map<string, string>")[F.col("column_name")]
    return headers.withColumn(
        "stored_as", F.coalesce(stored_name, F.lit(EXTRA_COLUMNS_FIELD))
    )


def map_to_columns(values: Column, names: Mapping[str | None, str]) -> Iterator[Column]:
    """Expand ``values``, a map keyed by header, into one column per stored name."""
    mapped_headers = [header for header in names if header is not None]
    overflow = F.map_filter(values, lambda header, _: ~header.isin(mapped_headers))
    for header, name in names.items():
        yield (overflow if header is None else values[F.lit(header)]).alias(
            name, metadata={_HEADER_METADATA_KEY: header}
        )


def unpivot_extra_columns(lines: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per non-null extra value, with ``id_columns``, ``column_name`` and ``value``."""
    names = get_extra_column_names(lines.schema)
    structs = (
        F.struct(F.lit(header), F.col(name))
        for header, name in names.items()
        if header is not None
    )
    entry_type = "struct<column_name: string, value: string>"
    entries = F.array(*(entry.cast(entry_type) for entry in structs)).cast(
        f"array<{entry_type}>"
    )
    if None in names:
        entries = F.concat(
            entries,
            F.coalesce(
                F.map_entries(names[None]).cast(f"array<{entry_type}>"), F.array()
            ),
        )
    return lines.select(*id_columns, F.inline(entries)).filter("value IS NOT NULL")
