SELECT row_id, provider_code, specialty_code, period_date, total_waiting,
    if(specialty_code IS NULL, NULL, (total_waiting / lag(total_waiting) OVER w - 1) * 100) AS backlog_mom_pct
FROM {{kept_lines}}
WINDOW w AS (PARTITION BY provider_code, specialty_code ORDER BY period_date NULLS LAST, row_id)
