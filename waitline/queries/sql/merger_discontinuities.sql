WITH monthly AS {{provider_monthly}},
events AS (
    SELECT successor_code, date_trunc('month', effective_date)::DATE AS merger_month, count(*) AS predecessor_count,
        unnest(list_append(list(old_code), successor_code)) AS provider_code
    FROM provider_mergers WHERE old_code <> successor_code GROUP BY 1, 2
), parties AS (
    SELECT e.*, coalesce(b.total_waiting, 0) AS earlier, coalesce(a.total_waiting, 0) AS later
    FROM events e
    LEFT JOIN monthly b ON b.provider_code = e.provider_code AND b.month = merger_month - INTERVAL 1 MONTH
    LEFT JOIN monthly a ON a.provider_code = e.provider_code AND a.month = merger_month
)
SELECT successor_code, merger_month, predecessor_count,
    max(earlier) FILTER (provider_code = successor_code) AS own_before,
    max(later) FILTER (provider_code = successor_code) AS own_after,
    sum(earlier)::BIGINT AS combined_before, sum(later)::BIGINT AS combined_after,
    (own_after / nullif(own_before, 0) - 1) * 100 AS raw_growth_pct,
    (combined_after / nullif(combined_before, 0) - 1) * 100 AS adjusted_growth_pct
FROM parties GROUP BY 1, 2, 3
