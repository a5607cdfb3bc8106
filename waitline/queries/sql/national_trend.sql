WITH totals AS (
    SELECT period_date, period_year, period_month,
        sum(COLUMNS(['total_waiting', 'within_18_weeks', 'over_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{kept_lines}} GROUP BY ALL
), rated AS (SELECT *, within_18_weeks * 100e0 / total_waiting AS rate FROM totals)
SELECT period_date, period_year, period_month, total_waiting, within_18_weeks, over_18_weeks, over_52_weeks,
    round(rate * 100) / 100 AS pct_within_18wk, 92e0 AS target_pct,
    round((92 - rate) * 100) / 100 AS gap_to_target_pct,
    avg(round(rate * 100) / 100) OVER (ORDER BY period_date NULLS LAST ROWS 2 PRECEDING) AS rolling_3m_pct
FROM rated
