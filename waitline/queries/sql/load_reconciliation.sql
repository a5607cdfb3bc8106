WITH fates AS (
    SELECT source_file, period_date,
        if(regexp_full_match(source_file, 'RTT_\d{4}_\d\d\.csv'), try_strptime(source_file, 'RTT_%Y_%m.csv'), NULL) AS file_month,
        CASE WHEN period_date IS NULL AND NOT period_is_missing THEN 'period' WHEN provider_code IS NULL THEN 'provider'
            WHEN provider_code LIKE 'Q%' THEN 'region' WHEN total_number > 0 THEN 'kept' ELSE 'waiting' END AS fate
    FROM {{typed_lines}}
)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (fate = 'period') AS unreadable_period,
    count(*) FILTER (fate = 'provider') AS no_provider, count(*) FILTER (fate = 'region') AS regional_total,
    count(*) FILTER (fate = 'waiting') AS no_waiting, count(*) FILTER (fate = 'kept') AS kept_rows,
    count(*) FILTER (fate = 'kept' AND period_date IS NULL) AS undated_rows,
    if(file_month IS NULL, NULL, count(*) FILTER (fate = 'kept' AND period_date < file_month)) AS late_rows
FROM fates GROUP BY source_file, file_month
