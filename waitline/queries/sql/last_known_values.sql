WITH lines AS (
    SELECT p.*, g.backlog_mom_pct,
        row_number() OVER (ORDER BY p.period_date NULLS LAST, p.specialty_code NULLS LAST, row_id) AS position
    FROM {{build_processed}} p JOIN {{backlog_growth}} g USING (row_id)
)
SELECT provider_code, arg_max(COLUMNS(* EXCLUDE (row_id, provider_code, position)), position)
FROM lines GROUP BY provider_code
