SELECT month, count(*) AS row_count, sum(l.total_waiting)::BIGINT AS total_waiting,
    sum(l.within_18_weeks)::BIGINT AS within_18_weeks, sum(COLUMNS(['over_18_weeks', 'over_52_weeks']))::BIGINT,
    round(sum(l.within_18_weeks) * 100e0 / sum(l.total_waiting) * 100) / 100 AS pct_within_18wk
FROM {{dated_lines}} l GROUP BY month
