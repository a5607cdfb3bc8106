SELECT *, false AS from_reissue FROM rtt_raw
UNION ALL
SELECT * EXCLUDE (issued_at), true FROM {{newest_issues}}
WHERE source_file IN (SELECT source_file FROM {{wanted_files}} EXCEPT SELECT source_file FROM rtt_raw)
