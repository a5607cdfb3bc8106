WITH monthly AS {{provider_monthly}}
SELECT old_code, o.month, successor_code, effective_date, date_diff('month', effective_date, o.month)::INT AS months_since_merger,
    o.total_waiting AS old_waiting, s.total_waiting AS successor_waiting, s.month IS NOT NULL AS both_reported
FROM monthly o JOIN provider_mergers ON old_code = o.provider_code
LEFT JOIN monthly s ON s.provider_code = successor_code AND s.month = o.month
WHERE old_code <> successor_code AND o.month >= effective_date
