"""Column groups and the declared schemas of the input tables."""

COUNT_COLUMNS = ("total_waiting", "over_18_weeks", "over_52_weeks")
TOTAL_COLUMNS = ("total_waiting", "within_18_weeks", "over_18_weeks", "over_52_weeks")

# A service is one specialty at one provider; a cell is one RTT part of a service in one period.
SERVICE_KEYS = ("provider_code", "specialty_code")
CELL_KEYS = ("period_date", *SERVICE_KEYS, "rtt_part")

# Maps the publisher's current headers to column names.
HEADER_COLUMNS = {
    "Period": "period",
    "Provider Org Code": "provider_code",
    "Provider Org Name": "provider_name",
    "Treatment Function Code": "specialty_code",
    "Treatment Function Name": "specialty_name",
    "RTT Part Description": "rtt_part",
    "Total Waiting": "total_waiting",
    "Gt18Weeks": "over_18_weeks",
    "Gt52Weeks": "over_52_weeks",
}

LINE_COLUMNS = (*HEADER_COLUMNS.values(), "source_file")
RAW_COLUMNS = ("row_id", *LINE_COLUMNS)

# Columns that the jobs add to a line, whether persisted or intermediate.
DERIVED_COLUMNS = tuple(
    """record_no from_reissue period_date period_year period_month within_18_weeks pct_within_18wk meets_92_standard
    pct_over_52wk is_pre_merger_code successor_org_code drop_reason file_month batch_id month salt""".split()
)

_RAW_SCHEMA = "row_id bigint, " + ", ".join(f"{name} string" for name in LINE_COLUMNS)

INPUT_SCHEMAS = {
    "rtt_raw": _RAW_SCHEMA,
    "rtt_reissues": f"{_RAW_SCHEMA}, issued_at timestamp_ntz",
    "extract_files": "file_path string, modified_at timestamp_ntz, content binary",
    "provider_mergers": "old_code string, successor_code string, effective_date date",
    "provider_directory": (
        "record_id bigint, provider_code string, provider_name string, provider_type string, "
        "region_code string, valid_from date, valid_to date"
    ),
    "provider_catchments": "catchment_id bigint, provider_code string, area_id bigint, referrals bigint",
    "planner_forecasts": (
        "forecast_id bigint, provider_code string, metric string, issued_on date, ds date, "
        "yhat double, yhat_lower double, yhat_upper double"
    ),
    "scenario_models": (
        "model_id bigint, provider_code string, specialty_code string, history_start date, "
        "history_end date, y_scale double, intercept double, slope double, "
        "changepoints array<struct<change_date: date, delta: double>>, "
        "yearly_weights array<double>, winter_weights array<double>, sigma double"
    ),
    "specialty_codes": "specialty_code string, specialty_name string, specialty_group string",
}
