WITH cells AS (
    SELECT provider_code, period_date, total_waiting, over_52_weeks,
        round_even((total_waiting - over_18_weeks) / total_waiting * 100 * 100, 0) / 100 AS pct_within_18wk,
        if(specialty_code IS NULL, NULL, (total_waiting / lag(total_waiting) OVER w - 1) * 100) AS growth_pct,
        row_number() OVER (ORDER BY period_date NULLS LAST, specialty_code NULLS LAST, rtt_part NULLS LAST) AS position
    FROM {{upsert_revised_cells}}
    WINDOW w AS (PARTITION BY provider_code, specialty_code ORDER BY period_date NULLS LAST, rtt_part NULLS LAST)
), figures AS (
    SELECT provider_code, arg_max(COLUMNS(* EXCLUDE (provider_code, position)), position), NULL AS month
    FROM cells GROUP BY provider_code
)
SELECT provider_code, period_date, total_waiting, over_52_weeks, pct_within_18wk, growth_pct AS backlog_mom_pct,
    score_rtt, score_backlog, score_52wk, score_growth, composite_risk_score, risk_band
FROM {{scored_figures}}
