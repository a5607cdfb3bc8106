WITH totals AS (
    SELECT coalesce(successor_code, provider_code) AS adjusted_code, specialty_code, month,
        count(DISTINCT provider_code) AS code_count, sum(COLUMNS(['total_waiting', 'over_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{dated_lines}} LEFT JOIN provider_mergers ON old_code = provider_code GROUP BY ALL
)
SELECT *, total_waiting - over_18_weeks AS within_18_weeks,
    round_even(within_18_weeks / total_waiting * 100 * 100, 0) / 100 AS pct_within_18wk,
    round_even(over_52_weeks / total_waiting * 100 * 100, 0) / 100 AS pct_over_52wk,
    pct_within_18wk >= 92 AS meets_92_standard,
    (total_waiting / lag(total_waiting) OVER (PARTITION BY adjusted_code, specialty_code ORDER BY month) - 1) * 100 AS growth_pct
FROM totals
