WITH offers AS (SELECT DISTINCT * FROM rtt_reissues),
lines AS (
    SELECT *, NULL::TIMESTAMP AS issued_at FROM {{kept_lines}}
    UNION ALL (WITH rtt_raw AS (FROM offers) SELECT k.*, issued_at FROM {{kept_lines}} k JOIN offers USING (row_id))
), versions AS (
    SELECT period_date, provider_code, specialty_code, rtt_part,
        sum(COLUMNS(['total_waiting', 'over_18_weeks', 'over_52_weeks']))::BIGINT, issued_at
    FROM lines GROUP BY ALL
)
SELECT *, if(issued_at IS NULL, 'kept', if(bool_or(issued_at IS NULL) OVER cell, 'updated', 'inserted')) AS action
FROM versions
WINDOW cell AS (PARTITION BY period_date, provider_code, specialty_code, rtt_part)
QUALIFY issued_at IS NOT DISTINCT FROM max(issued_at) OVER cell
