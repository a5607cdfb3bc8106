SELECT period_date, provider_code, specialty_code, rtt_part, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT (total_waiting, over_18_weeks, over_52_weeks)) AS version_count, max(row_id) AS last_row_id,
    (sum(total_waiting) - arg_max(total_waiting, row_id))::BIGINT AS excess_waiting
FROM {{kept_lines}} GROUP BY ALL HAVING count(*) > 1
