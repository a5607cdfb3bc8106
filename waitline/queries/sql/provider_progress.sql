WITH monthly AS {{provider_monthly}}
SELECT c.provider_code, c.month, c.total_waiting, c.pct_within_18wk,
    c.total_waiting - m.total_waiting AS waiting_mom_change, c.total_waiting - y.total_waiting AS waiting_yoy_change,
    round((c.pct_within_18wk - m.pct_within_18wk) * 100) / 100 AS rtt_pct_mom_change,
    round((c.pct_within_18wk - y.pct_within_18wk) * 100) / 100 AS rtt_pct_yoy_change
FROM monthly c
LEFT JOIN monthly m ON m.provider_code = c.provider_code AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.provider_code = c.provider_code AND y.month = c.month - INTERVAL 12 MONTH
