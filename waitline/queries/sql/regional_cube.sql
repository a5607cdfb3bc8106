WITH lines AS (
    SELECT l.*, coalesce(d.region_code, 'unknown') AS region_code, coalesce(c.specialty_group, 'unknown') AS specialty_group
    FROM {{dated_lines}} l JOIN {{provider_directory_lookup}} d USING (provider_code, month)
    LEFT JOIN specialty_codes c USING (specialty_code)
)
SELECT month, ['region_group', 'region', 'group', 'national'][grouping(region_code, specialty_group) + 1] AS level,
    region_code, specialty_group, count(DISTINCT provider_code) AS provider_count,
    sum(COLUMNS(['total_waiting', 'over_18_weeks', 'over_52_weeks']))::BIGINT,
    round(sum(within_18_weeks) * 100e0 / sum(total_waiting) * 100) / 100 AS pct_within_18wk
FROM lines GROUP BY month, CUBE (region_code, specialty_group)
