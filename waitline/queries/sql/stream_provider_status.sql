SELECT provider_code, month AS latest_month, total_waiting, pct_within_18wk, performance_status,
    lag(month) OVER w AS previous_month, lag(performance_status) OVER w AS previous_status,
    coalesce(previous_status <> performance_status, false) AS status_changed
FROM {{provider_monthly}}
WINDOW w AS (PARTITION BY provider_code ORDER BY month)
QUALIFY lead(month) OVER w IS NULL
