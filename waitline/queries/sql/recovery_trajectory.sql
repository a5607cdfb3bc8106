SELECT provider_code, period_date, mean_pct AS pct_within_18wk, improvement_rate,
    if(92 - mean_pct < 1e-9, 0, 92 - mean_pct) AS gap_to_target,
    if(improvement_rate > 0, round_even(round(gap_to_target / improvement_rate, 6), 0), 999) AS months_to_92pct,
    months_to_92pct <= 14 AS on_track_by_mar_2025
FROM {{improvement_rates}}
QUALIFY period_date = max(period_date) OVER (PARTITION BY provider_code)
