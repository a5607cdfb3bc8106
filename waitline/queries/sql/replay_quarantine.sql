-- A full rebuild, after rewriting the periods of the two further forms as ISO dates.
WITH written AS (
    SELECT *, regexp_replace(period, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '(?i)winter \d{4}') THEN bare[8:] || '-01-01'
            WHEN regexp_full_match(bare, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(bare, '%d %B %Y')::DATE::VARCHAR
        END AS rewritten
    FROM rtt_raw
), rebuilt AS (
    WITH rtt_raw AS (SELECT * EXCLUDE (bare, rewritten) REPLACE (coalesce(rewritten, period) AS period) FROM written)
    FROM {{build_processed}}
)
SELECT row_id, w.period, r.provider_code, r.specialty_code, period_date, r.total_waiting, r.over_18_weeks,
    r.over_52_weeks, pct_within_18wk, successor_org_code, rewritten IS NOT NULL AS recovered
FROM rebuilt r JOIN written w USING (row_id)
