-- Every raw line with its period and counts read. A count that cannot be read is null here.
WITH stripped AS (
    SELECT *,
        list_transform(
            [period, total_waiting, over_18_weeks, over_52_weeks],
            lambda v: regexp_replace(v, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')
        ) AS bare
    FROM rtt_raw
), numbers AS (
    SELECT * EXCLUDE (bare), bare[1] AS p,
        list_transform(bare[2:4], lambda v: CASE
            WHEN regexp_full_match(replace(v, '*', '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(replace(v, '*', '0') AS DOUBLE)) AS BIGINT)
        END) AS n
    FROM stripped
)
SELECT * EXCLUDE (p, n),
    CASE
        WHEN regexp_full_match(p, '[A-Za-z]+ \d{4}') THEN try_strptime(p, ['%B %Y', '%b %Y'])
        WHEN regexp_full_match(p, '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(p, '%d/%m/%Y'), try_strptime(p, '%m/%d/%Y'))
        WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d') THEN try_strptime(p, '%Y-%m-%d')
        WHEN regexp_full_match(p, '\d{4}-\d\d') THEN try_strptime(p, '%Y-%m')
    END::DATE AS period_date,
    coalesce(p, '') = '' AS period_is_missing,
    n[1] AS total_number, n[2] AS over_18_number, n[3] AS over_52_number
FROM numbers
