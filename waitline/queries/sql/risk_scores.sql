WITH figures AS (SELECT *, backlog_mom_pct AS growth_pct, NULL AS month FROM {{latest_snapshot}})
SELECT provider_code, score_rtt, score_backlog, score_52wk, score_growth, composite_risk_score, risk_band
FROM {{scored_figures}}
