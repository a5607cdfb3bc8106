-- The processed lines without the merger columns.
WITH kept AS (
    SELECT row_id, period, provider_code, provider_name, specialty_code, specialty_name, rtt_part,
        total_number AS total_waiting, coalesce(over_18_number, 0) AS over_18_weeks,
        coalesce(over_52_number, 0) AS over_52_weeks, source_file, period_date
    FROM {{typed_lines}}
    WHERE provider_code NOT LIKE 'Q%' AND total_number > 0 AND (period_date IS NOT NULL OR period_is_missing)
)
SELECT *, year(period_date)::INT AS period_year, month(period_date)::INT AS period_month,
    total_waiting - over_18_weeks AS within_18_weeks,
    round_even(within_18_weeks / total_waiting * 100 * 100, 0) / 100 AS pct_within_18wk,
    pct_within_18wk >= 92 AS meets_92_standard,
    round_even(over_52_weeks / total_waiting * 100 * 100, 0) / 100 AS pct_over_52wk
FROM kept
