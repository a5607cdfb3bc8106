WITH lists AS (SELECT * FROM {{monthly_series}} WHERE level = 'service' AND metric = 'waiting_list'),
growth AS (
    SELECT c.provider_code, c.specialty_code, c.ds, (c.y / p.y - 1) * 100 AS growth_pct
    FROM lists c JOIN lists p
        ON p.provider_code = c.provider_code AND p.specialty_code = c.specialty_code AND p.ds = c.ds - INTERVAL 1 MONTH
), usual AS (
    SELECT provider_code, specialty_code, median(growth_pct) AS median_growth, mad(growth_pct) AS mad
    FROM growth GROUP BY ALL HAVING count(*) >= 12
)
SELECT *, 0.6745e0 * (growth_pct - median_growth) / mad AS robust_z
FROM growth JOIN usual USING (provider_code, specialty_code) WHERE mad >= 1e-9 AND abs(robust_z) > 3.5
