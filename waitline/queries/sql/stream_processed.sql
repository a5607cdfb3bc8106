SELECT row_id, provider_code, specialty_code, rtt_part, period_date, total_waiting, over_18_weeks, over_52_weeks,
    pct_within_18wk, meets_92_standard, is_pre_merger_code, successor_org_code
FROM {{build_processed}}
