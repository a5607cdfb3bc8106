SELECT period, period_date, year(period_date)::INT AS period_year, month(period_date)::INT AS period_month,
    CASE WHEN period_date IS NOT NULL THEN 'ok' WHEN period_is_missing THEN 'missing' ELSE 'unreadable' END AS status,
    count(*) AS row_count
FROM {{typed_lines}}
GROUP BY ALL
