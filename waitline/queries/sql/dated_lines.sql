SELECT *, date_trunc('month', period_date)::DATE AS month FROM {{kept_lines}} WHERE period_date IS NOT NULL
