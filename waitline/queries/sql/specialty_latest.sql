WITH totals AS (
    SELECT specialty_name AS specialty, period_date,
        sum(COLUMNS(['total_waiting', 'over_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{latest_lines}} GROUP BY ALL
)
SELECT specialty, period_date, total_waiting, over_18_weeks,
    round(over_18_weeks * 100e0 / total_waiting * 100) / 100 AS pct_over_18wk,
    round(over_52_weeks * 100e0 / total_waiting * 100) / 100 AS pct_over_52wk,
    rank() OVER (ORDER BY over_18_weeks * 100e0 / total_waiting DESC)::INT AS worst_rank
FROM totals
