WITH names AS (
    SELECT provider_code, month, provider_name FROM {{dated_lines}} WHERE provider_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY provider_code, month ORDER BY count(*) DESC, provider_name) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider_code ORDER BY month)
        - row_number() OVER (PARTITION BY provider_code, provider_name ORDER BY month) AS run
    FROM names
)
SELECT provider_code, provider_name, min(month) AS valid_from,
    lead(min(month)) OVER (PARTITION BY provider_code ORDER BY min(month)) AS valid_to, count(*)::INT AS months_reported
FROM numbered GROUP BY provider_code, provider_name, run
