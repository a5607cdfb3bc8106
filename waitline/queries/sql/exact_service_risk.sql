WITH totals AS (
    SELECT provider_code, specialty_code, month, sum(COLUMNS(['total_waiting', 'within_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{dated_lines}} WHERE specialty_code IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT *, round(within_18_weeks * 100e0 / total_waiting * 100) / 100 AS pct_within_18wk,
        (total_waiting / lag(total_waiting) OVER w - 1) * 100 AS growth_pct
    FROM totals WINDOW w AS (PARTITION BY provider_code, specialty_code ORDER BY month)
)
SELECT * FROM {{scored_figures}}
