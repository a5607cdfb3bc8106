WITH shared AS (SELECT source_file FROM rtt_raw INTERSECT SELECT source_file FROM rtt_reissues),
lines AS (
    SELECT *, 'old' AS side FROM {{kept_lines}}
    UNION ALL (WITH rtt_raw AS {{newest_issues}} SELECT *, 'new' FROM {{kept_lines}})
), cells AS (
    SELECT side, struct_pack(source_file, period_date, provider_code, specialty_code, rtt_part) AS cell,
        [sum(total_waiting), sum(over_18_weeks), sum(over_52_weeks)]::BIGINT[] AS counts
    FROM lines SEMI JOIN shared USING (source_file) GROUP BY ALL
)
SELECT unnest(coalesce(o.cell, n.cell)), if(o.side IS NULL, 'added', if(n.side IS NULL, 'removed', 'changed')) AS change_type,
    o.counts[1] AS old_total_waiting, n.counts[1] AS new_total_waiting, o.counts[2] AS old_over_18_weeks,
    n.counts[2] AS new_over_18_weeks, o.counts[3] AS old_over_52_weeks, n.counts[3] AS new_over_52_weeks
FROM (FROM cells WHERE side = 'old') o FULL JOIN (FROM cells WHERE side = 'new') n ON o.cell IS NOT DISTINCT FROM n.cell
WHERE o.counts IS DISTINCT FROM n.counts
