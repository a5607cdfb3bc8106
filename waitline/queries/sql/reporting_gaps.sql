WITH monthly AS {{provider_monthly}},
expected AS (
    SELECT provider_code, unnest(generate_series(min(month), (SELECT max(month) FROM monthly), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly GROUP BY provider_code
), missing AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY provider_code ORDER BY month) AS run
    FROM expected ANTI JOIN monthly USING (provider_code, month)
), gaps AS (
    SELECT provider_code, min(month) AS gap_start, max(month) AS gap_end, count(*)::INT AS months_missing
    FROM missing GROUP BY provider_code, run
)
SELECT g.*, gap_end = (SELECT max(month) FROM monthly) AS is_open, b.total_waiting AS waiting_before,
    a.total_waiting AS waiting_after
FROM gaps g
JOIN monthly b ON b.provider_code = g.provider_code AND b.month = gap_start - INTERVAL 1 MONTH
LEFT JOIN monthly a ON a.provider_code = g.provider_code AND a.month = gap_end + INTERVAL 1 MONTH
