WITH totals AS (
    SELECT ['service', 'provider', 'specialty', 'national'][grouping(provider_code, specialty_code) + 1] AS level,
        provider_code, specialty_code, month, sum(total_waiting)::DOUBLE AS waiting, sum(within_18_weeks)::DOUBLE AS in_time
    FROM {{dated_lines}} GROUP BY month, CUBE (provider_code, specialty_code)
)
SELECT level, provider_code, specialty_code, unnest(['waiting_list', 'rtt_rate']) AS metric, month AS ds,
    unnest([waiting, in_time / waiting * 100]) AS y
FROM totals WHERE specialty_code IS NOT NULL OR level IN ('national', 'provider')
