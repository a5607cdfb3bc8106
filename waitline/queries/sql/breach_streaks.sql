WITH numbered AS (
    SELECT *, max(month) OVER (PARTITION BY provider_code) AS own_last_month,
        row_number() OVER (PARTITION BY provider_code ORDER BY month)
        - row_number() OVER (PARTITION BY provider_code, pct_within_18wk < 92 ORDER BY month) AS run
    FROM {{provider_monthly}}
)
SELECT provider_code, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months_in_breach,
    min(pct_within_18wk) AS worst_pct, first(month ORDER BY pct_within_18wk, month) AS worst_month,
    max(month) = own_last_month AS is_current
FROM numbered WHERE pct_within_18wk < 92 GROUP BY provider_code, run, own_last_month
