WITH means AS (
    SELECT provider_code, period_date, sum(round(pct_within_18wk * 100)::HUGEINT) / count(*) / 100 AS mean_pct
    FROM {{dated_lines}} GROUP BY ALL
), steps AS (
    SELECT *, if(abs(mean_pct - lag(mean_pct) OVER w) <= 1e-9, 0, mean_pct - lag(mean_pct) OVER w) AS mean_step
    FROM means WINDOW w AS (PARTITION BY provider_code ORDER BY period_date)
), rates AS (
    SELECT *, (lag(mean_step, 2) OVER v + lag(mean_step) OVER v + mean_step) / 3 AS rate
    FROM steps WINDOW v AS (PARTITION BY provider_code ORDER BY period_date)
)
SELECT * EXCLUDE (rate), if(abs(rate) <= 1e-9, 0, rate) AS improvement_rate FROM rates
