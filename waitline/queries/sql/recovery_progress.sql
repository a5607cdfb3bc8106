SELECT period_date, total_waiting, pct_within_18wk,
    lag(total_waiting) OVER w AS prev_month_waiting, lag(pct_within_18wk) OVER w AS prev_month_pct,
    total_waiting - prev_month_waiting AS waiting_mom_change,
    round((pct_within_18wk - prev_month_pct) * 100) / 100 AS rtt_pct_mom_change,
    lag(pct_within_18wk, 12) OVER w AS same_month_last_year_pct,
    round((pct_within_18wk - same_month_last_year_pct) * 100) / 100 AS rtt_pct_yoy_change
FROM {{national_trend}}
WINDOW w AS (ORDER BY period_date NULLS LAST)
