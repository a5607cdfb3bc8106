WITH incoming AS (SELECT * FROM {{newest_issues}} WHERE source_file IN (SELECT source_file FROM {{wanted_files}}))
SELECT *, false AS from_reissue FROM rtt_raw WHERE source_file NOT IN (SELECT source_file FROM incoming)
UNION ALL
SELECT * EXCLUDE (issued_at), true FROM incoming
