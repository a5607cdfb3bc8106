WITH monthly AS {{provider_monthly}}
SELECT c.provider_code, c.month, c.total_waiting, p.total_waiting AS previous_waiting,
    (c.total_waiting / p.total_waiting - 1) * 100 AS growth_pct,
    EXISTS (
        FROM provider_mergers WHERE successor_code = c.provider_code AND date_trunc('month', effective_date) = c.month
    ) AS merger_in_month
FROM monthly c JOIN monthly p ON p.provider_code = c.provider_code AND p.month = c.month - INTERVAL 1 MONTH
WHERE c.total_waiting * 5 >= p.total_waiting * 6
