WITH years AS (
    SELECT provider_code, year(month)::INT AS period_year,
        map_from_entries(list((month(month), pct_within_18wk))) AS pct,
        count(*)::INT AS months_reported, sum(within_18_weeks) * 100e0 / sum(total_waiting) AS year_pct
    FROM {{provider_monthly}} GROUP BY ALL
)
SELECT provider_code, period_year, pct[1] AS m01, pct[2] AS m02, pct[3] AS m03, pct[4] AS m04, pct[5] AS m05,
    pct[6] AS m06, pct[7] AS m07, pct[8] AS m08, pct[9] AS m09, pct[10] AS m10, pct[11] AS m11, pct[12] AS m12,
    months_reported, year_pct
FROM years
