WITH lines AS (
    SELECT l.*, coalesce(final_code, provider_code) AS org_code
    FROM {{dated_lines}} l LEFT JOIN {{merger_final_successors}} ON old_code = provider_code
), totals AS (
    SELECT org_code, month, sum(COLUMNS(['total_waiting', 'within_18_weeks', 'over_52_weeks']))::BIGINT FROM lines GROUP BY ALL
), figures AS (
    SELECT *, round(within_18_weeks * 100e0 / total_waiting * 100) / 100 AS pct_within_18wk,
        (total_waiting / lag(total_waiting) OVER (PARTITION BY org_code ORDER BY month) - 1) * 100 AS growth_pct
    FROM totals
)
SELECT org_code, month, code_count, total_waiting, growth_pct, composite_risk_score, risk_band
FROM {{scored_figures}} JOIN (SELECT org_code, count(DISTINCT provider_code) AS code_count FROM lines GROUP BY ALL) USING (org_code)
WHERE month = (SELECT max(month) FROM totals)
