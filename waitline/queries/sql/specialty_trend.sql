WITH totals AS (
    SELECT month, rtt_part, specialty_code, sum(COLUMNS(['total_waiting', 'over_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{dated_lines}} WHERE rtt_part IS NOT NULL AND specialty_code IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, over_18_weeks * 100e0 / total_waiting AS pct_over_18wk,
        rank() OVER (PARTITION BY month, rtt_part ORDER BY pct_over_18wk DESC)::INT AS worst_rank
    FROM totals
)
SELECT r.*, p.worst_rank AS prev_month_rank
FROM ranked r LEFT JOIN ranked p
    ON p.rtt_part = r.rtt_part AND p.specialty_code = r.specialty_code AND p.month + INTERVAL 1 MONTH = r.month
