WITH totals AS (
    SELECT provider_code, month, specialty_code, sum(COLUMNS(['total_waiting', 'over_18_weeks']))::BIGINT
    FROM {{dated_lines}} WHERE specialty_code IS NOT NULL GROUP BY ALL
)
SELECT provider_code, month,
    row_number() OVER (PARTITION BY provider_code, month ORDER BY over_18_weeks DESC, specialty_code)::INT AS priority,
    specialty_code, total_waiting, over_18_weeks, over_18_weeks * 100e0 / total_waiting AS pct_over_18wk,
    over_18_weeks * 100e0 / sum(over_18_weeks) OVER (PARTITION BY provider_code, month) AS share_of_provider_pct
FROM totals WHERE over_18_weeks > 0 QUALIFY priority <= 3
