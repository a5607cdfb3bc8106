WITH outlooks AS (
    SELECT *, if(92 - mean_pct < 1e-9, 0, 92 - mean_pct) AS gap,
        if(improvement_rate > 0, round_even(round(gap / improvement_rate, 6), 0), 999) AS months_to_92pct
    FROM {{improvement_rates}}
), followed AS (
    SELECT a.provider_code, a.period_date, a.mean_pct, a.months_to_92pct, a.months_to_92pct <= 14 AS on_track,
        count(b.period_date)::INT AS periods_observed,
        (min(datediff('month', a.period_date, b.period_date)) FILTER (b.mean_pct >= 92 - 1e-9))::INT AS months_taken
    FROM outlooks a LEFT JOIN outlooks b
        ON b.provider_code = a.provider_code AND datediff('month', a.period_date, b.period_date) BETWEEN 1 AND 14
    WHERE datediff('month', a.period_date, (SELECT max(period_date) FROM outlooks)) >= 14
    GROUP BY ALL
)
SELECT *, CASE WHEN mean_pct >= 92 - 1e-9 THEN 'already_met' WHEN periods_observed = 0 THEN 'unobserved'
    WHEN on_track AND months_taken IS NOT NULL THEN 'met_as_predicted' WHEN on_track THEN 'false_hope'
    WHEN months_taken IS NOT NULL THEN 'met_unexpectedly' ELSE 'missed_as_predicted' END AS outcome
FROM followed
