WITH counted AS (
    SELECT w.*,
        (SELECT count(*) FROM rtt_raw r WHERE r.source_file = w.source_file) AS held_rows,
        (SELECT count(DISTINCT issued_at) FROM rtt_reissues r WHERE r.source_file = w.source_file) AS issue_count,
        (SELECT count(*) FROM {{newest_issues}} r WHERE r.source_file = w.source_file) AS offered_rows
    FROM {{wanted_files}} w
)
SELECT *, if(held_rows > 0, 'held', if(issue_count > 0, 'on_offer', 'missing')) AS status FROM counted
