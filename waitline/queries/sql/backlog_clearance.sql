-- Tries every number of ended waits.
SELECT provider_code, month, total_waiting, over_18_weeks, pct_within_18wk,
    coalesce(list_min(list_filter(
        range(total_waiting), lambda n: round(within_18_weeks * 100e0 / (total_waiting - n) * 100) / 100 >= 92
    )), total_waiting) AS waits_to_clear,
    waits_to_clear * 100e0 / total_waiting AS clearance_pct
FROM (FROM {{provider_monthly}} QUALIFY month = max(month) OVER ())
