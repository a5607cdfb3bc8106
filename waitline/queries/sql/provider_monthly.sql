WITH totals AS (
    SELECT provider_code, month, count(*) AS row_count,
        sum(COLUMNS(['total_waiting', 'within_18_weeks', 'over_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{dated_lines}} GROUP BY ALL
)
SELECT provider_code, month, row_count, total_waiting, within_18_weeks, over_18_weeks, over_52_weeks,
    round(within_18_weeks * 100e0 / total_waiting * 100) / 100 AS pct_within_18wk,
    round(over_52_weeks * 100e0 / total_waiting * 100) / 100 AS pct_over_52wk,
    if(pct_within_18wk >= 92, 'MEETS TARGET', if(pct_within_18wk >= 75, 'CLOSE TO TARGET', 'BELOW TARGET'))
        AS performance_status
FROM totals
