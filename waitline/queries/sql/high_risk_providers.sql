SELECT trust_code, trust_name, total_waiting, pct_within_18wk,
    round((92 - pct_within_18wk) * 100) / 100 AS gap_to_target_pct, over_52_weeks, composite_risk_score, risk_band,
    if(total_waiting >= 50000, 'LARGE (50k+)', if(total_waiting >= 20000, 'MEDIUM (20-50k)', 'SMALL (<20k)'))
        AS trust_size_band
FROM {{provider_latest}}
WHERE risk_band = 'HIGH'
