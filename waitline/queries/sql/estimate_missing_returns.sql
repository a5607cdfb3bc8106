WITH reports AS (FROM {{provider_monthly}}),
carried AS (
    SELECT r.* EXCLUDE (month), month AS source_month, (r.month + to_months(age))::DATE AS month, age > 0 AS is_estimated
    FROM reports r, range(7) AS ages(age)
)
SELECT provider_code, month, is_estimated, source_month, total_waiting, over_18_weeks, over_52_weeks, pct_within_18wk
FROM carried c
WHERE month <= (SELECT max(month) FROM reports) AND NOT (is_estimated AND EXISTS (
    FROM provider_mergers
    WHERE old_code = c.provider_code AND old_code <> successor_code AND date_trunc('month', effective_date) <= c.month
))
QUALIFY source_month = max(source_month) OVER (PARTITION BY provider_code, month)
