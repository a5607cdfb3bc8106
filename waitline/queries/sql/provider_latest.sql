WITH totals AS (
    SELECT provider_code, provider_name, period_date,
        sum(COLUMNS(['total_waiting', 'within_18_weeks', 'over_52_weeks']))::BIGINT
    FROM {{latest_lines}} GROUP BY ALL
)
SELECT provider_code AS trust_code, provider_name AS trust_name, period_date, total_waiting, within_18_weeks,
    over_52_weeks, round(within_18_weeks * 100e0 / total_waiting * 100) / 100 AS pct_within_18wk,
    if(pct_within_18wk >= 92, 'MEETS TARGET', if(pct_within_18wk >= 75, 'CLOSE TO TARGET', 'BELOW TARGET'))
        AS performance_status,
    composite_risk_score, risk_band
FROM totals LEFT JOIN {{risk_scores}} USING (provider_code)
