WITH services AS (
    SELECT month, provider_code, specialty_code, sum(total_waiting) AS total, sum(within_18_weeks) AS within
    FROM {{dated_lines}} GROUP BY ALL
), rated AS (
    SELECT *, total / sum(total) OVER (PARTITION BY month) AS w, within * 100e0 / total AS r FROM services
), months AS (
    SELECT month, lag(month) OVER v AS previous_month, lag(sum(within) * 100e0 / sum(total)) OVER v AS national
    FROM services GROUP BY month WINDOW v AS (ORDER BY month)
), present AS (
    SELECT DISTINCT m.*, provider_code, specialty_code
    FROM months m JOIN services s ON s.month IN (m.month, previous_month) WHERE previous_month IS NOT NULL
), effects AS (
    SELECT p.* EXCLUDE (national),
        CASE WHEN a.w IS NULL THEN 'entered' WHEN b.w IS NULL THEN 'left' ELSE 'both' END AS presence,
        if(presence = 'both', a.w * (b.r - a.r), 0) AS performance_effect,
        if(presence = 'both', (b.w - a.w) * (b.r - national), 0) AS volume_effect,
        CASE presence WHEN 'entered' THEN b.w * (b.r - national) WHEN 'left' THEN a.w * (national - a.r) ELSE 0 END
            AS coverage_effect
    FROM present p
    LEFT JOIN rated a ON a.month = p.previous_month AND a.provider_code = p.provider_code
        AND a.specialty_code IS NOT DISTINCT FROM p.specialty_code
    LEFT JOIN rated b ON b.month = p.month AND b.provider_code = p.provider_code
        AND b.specialty_code IS NOT DISTINCT FROM p.specialty_code
)
SELECT month, previous_month, provider_code, specialty_code, presence,
    if(abs(COLUMNS('.*_effect')) <= 1e-15, 0, COLUMNS('.*_effect'))
FROM effects
