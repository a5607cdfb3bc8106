"""Character-by-character CSV parser for extract files, used as a reference implementation for the Spark loader."""

from waitline.operators.extracts import NULL_MARKERS
from waitline.schemas import HEADER_COLUMNS


def classify_file(path, content):
    """Return a file's load status and its records (header first), with None for the records if it is not loaded."""
    if "/" in path or not (path.startswith("RTT_") and path.endswith(".csv")):
        return "ignored", None
    try:
        records = _parse_records(content.decode("utf-8").removeprefix("\ufeff"))
    except UnicodeDecodeError:
        return "bad_encoding", None
    if records == []:
        return "empty", None
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", None
    return "loaded", records


def audit_files(files):
    rows = []
    for path, content in files.items():
        status, records = classify_file(path, content)
        counts = (
            (len(records) - 1, sum(len(record) < len(records[0]) for record in records))
            if records
            else (None, None)
        )
        rows.append((path, status, len(content), *counts))
    return rows


def normalize_headers(header):
    """Return the header's schema version and its column names mapped to the current schema."""
    names = [name.strip() for name in header]
    for version, legacy_template in (("V1", "Gt {} Weeks"), ("V2", ">={} Weeks")):
        if legacy_template.format(18) in names:
            renames = {
                legacy_template.format(weeks): f"Gt{weeks}Weeks" for weeks in (18, 52)
            }
            return version, [renames.get(name, name) for name in names]
    return "V3", names


def parse_raw_lines(files):
    """Return the raw rows of all loadable files, with row IDs assigned in file name and record order."""
    rows = []
    for path in sorted(files):
        _, records = classify_file(path, files[path])
        names = normalize_headers(records[0])[1] if records else []
        for record_no, record in enumerate((records or [])[1:], start=1):
            padded = record + [""] * len(names)
            values = {name: padded[names.index(name)] for name in names}
            values = {
                name: None if value in NULL_MARKERS else value
                for name, value in values.items()
            }
            mapped_values = {
                column: values.pop(header, None)
                for header, column in HEADER_COLUMNS.items()
            }
            lineage = {
                "row_id": len(rows) + 1,
                "source_file": path,
                "record_no": record_no,
            }
            rows.append({**lineage, **mapped_values, "extra": values})
    return rows


def _parse_records(text):
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char * (state == "quoted")
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char + next_char == "\r\n":
            continue
        elif char == "\n":
            records += [fields] * bool(raw_record.strip(" "))
            fields, raw_record, state = [""], "", "start"
            continue
        elif char == ",":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1] += char
            state = "bare"
        raw_record += char
    return (
        None if state == "quoted" else records + [fields] * bool(raw_record.strip(" "))
    )
