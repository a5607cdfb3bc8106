SELECT 'v_national_rtt_trend' AS view_name, count(*) AS row_count, 11 AS column_count,
    coalesce(sum(total_waiting), 0)::BIGINT AS total_waiting
FROM {{national_trend}}
UNION ALL SELECT 'v_trust_rtt_latest', count(*), 10, coalesce(sum(total_waiting), 0)::BIGINT FROM {{provider_latest}}
UNION ALL SELECT 'v_specialty_rtt', count(*), 7, coalesce(sum(total_waiting), 0)::BIGINT FROM {{specialty_latest}}
UNION ALL SELECT 'v_high_risk_trusts', count(*), 9, coalesce(sum(total_waiting), 0)::BIGINT FROM {{high_risk_providers}}
UNION ALL SELECT 'v_recovery_progress', count(*), 9, coalesce(sum(total_waiting), 0)::BIGINT FROM {{recovery_progress}}
