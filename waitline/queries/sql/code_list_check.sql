SELECT l.specialty_code, l.specialty_name, c.specialty_name AS listed_name,
    CASE WHEN l.specialty_code IS NULL THEN 'no_code' WHEN c.specialty_code IS NULL THEN 'unknown_code'
        WHEN l.specialty_name IS NULL THEN 'no_name' WHEN l.specialty_name = c.specialty_name THEN 'match'
        WHEN translate(l.specialty_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(c.specialty_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') THEN 'spelling'
        ELSE 'mismatch' END AS status,
    count(*) AS row_count, count(DISTINCT provider_code) AS provider_count, sum(total_waiting)::BIGINT AS total_waiting
FROM {{kept_lines}} l LEFT JOIN specialty_codes c ON c.specialty_code = l.specialty_code
GROUP BY ALL
