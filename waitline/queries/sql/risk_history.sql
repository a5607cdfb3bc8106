WITH figures AS (
    SELECT *, (total_waiting / lag(total_waiting) OVER (PARTITION BY provider_code ORDER BY month) - 1) * 100 AS growth_pct
    FROM {{provider_monthly}}
)
SELECT provider_code, month, growth_pct, score_rtt, score_backlog, score_52wk, score_growth, composite_risk_score, risk_band
FROM {{scored_figures}}
