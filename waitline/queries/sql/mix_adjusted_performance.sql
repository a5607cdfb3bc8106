WITH lines AS (
    SELECT *, sum(over_18_weeks) OVER w / sum(total_waiting) OVER w AS national_share
    FROM {{dated_lines}} WINDOW w AS (PARTITION BY month, specialty_code)
)
SELECT provider_code, month, sum(l.total_waiting)::BIGINT AS total_waiting, sum(over_18_weeks)::BIGINT AS observed_over_18,
    sum(l.total_waiting * national_share) AS expected_over_18,
    if(expected_over_18 > 0, observed_over_18 / expected_over_18, NULL) AS observed_to_expected
FROM lines l GROUP BY provider_code, month
