SELECT m.provider_code, month, total_waiting, record_id, d.provider_name AS directory_name, provider_type, region_code,
    count(record_id) OVER (PARTITION BY m.provider_code, month) AS match_count
FROM {{provider_monthly}} m LEFT JOIN provider_directory d
    ON d.provider_code = m.provider_code AND coalesce(valid_from <= month, true) AND coalesce(valid_to > month, true)
QUALIFY row_number() OVER (PARTITION BY m.provider_code, month ORDER BY valid_from DESC NULLS LAST, record_id DESC) = 1
