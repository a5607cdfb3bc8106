WITH totals AS (
    SELECT l.provider_code, month, sum(l.total_waiting)::BIGINT AS total_waiting,
        sum(l.over_18_weeks)::BIGINT AS over_18_low,
        over_18_low + 4 * count(*) FILTER (trim(r.over_18_weeks, ' ') = '*') AS over_18_high,
        sum(l.over_52_weeks)::BIGINT AS over_52_low,
        over_52_low + 4 * count(*) FILTER (trim(r.over_52_weeks, ' ') = '*') AS over_52_high
    FROM {{dated_lines}} l JOIN rtt_raw r USING (row_id) GROUP BY 1, 2
)
SELECT *, round((total_waiting - over_18_high) * 100e0 / total_waiting * 100) / 100 AS pct_low,
    round((total_waiting - over_18_low) * 100e0 / total_waiting * 100) / 100 AS pct_high,
    if(pct_low >= 92, 'MEETS', if(pct_high < 92, 'MISSES', 'UNCERTAIN')) AS verdict
FROM totals
