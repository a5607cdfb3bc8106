WITH reported AS (
    SELECT provider_code AS region_code, date_trunc('month', period_date)::DATE AS month,
        sum(coalesce(total_number, 0))::BIGINT AS reported_waiting
    FROM {{typed_lines}} WHERE provider_code LIKE 'Q%' AND period_date IS NOT NULL GROUP BY ALL
), members AS (
    SELECT region_code, month, sum(total_waiting)::BIGINT AS member_waiting, count(*) AS providers
    FROM {{provider_directory_lookup}} WHERE region_code IS NOT NULL GROUP BY ALL
)
SELECT region_code, month, reported_waiting, member_waiting, coalesce(providers, 0) AS member_count,
    reported_waiting - member_waiting AS difference, difference * 100e0 / member_waiting AS difference_pct
FROM reported FULL JOIN members USING (region_code, month)
