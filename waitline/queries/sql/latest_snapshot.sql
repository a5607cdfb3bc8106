SELECT provider_code, provider_name, specialty_code, period_date, total_waiting, over_18_weeks, over_52_weeks,
    pct_within_18wk, backlog_mom_pct
FROM {{last_known_values}}
