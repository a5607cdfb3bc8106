WITH monthly AS {{provider_monthly}},
ratios AS (
    SELECT c.provider_code, c.month,
        c.total_waiting / (sum(n.total_waiting * if(abs(date_diff('month', c.month, n.month)) = 6, 0.5e0, 1)) / 12) AS ratio
    FROM monthly c JOIN monthly n ON n.provider_code = c.provider_code AND abs(date_diff('month', c.month, n.month)) <= 6
    GROUP BY c.provider_code, c.month, c.total_waiting HAVING count(*) = 13
)
SELECT provider_code, month(month)::INT AS month_of_year, count(*)::INT AS n_years, avg(ratio) AS seasonal_index,
    month(month) NOT BETWEEN 4 AND 9 AS is_winter
FROM ratios GROUP BY ALL
