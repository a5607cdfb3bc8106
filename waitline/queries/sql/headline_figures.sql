WITH monthly AS {{provider_monthly}},
peak AS (SELECT month, sum(total_waiting)::BIGINT AS waiting FROM monthly GROUP BY month ORDER BY waiting DESC, month LIMIT 1)
SELECT (SELECT count(DISTINCT provider_code) FROM monthly) AS providers_analysed,
    (SELECT month FROM peak) AS peak_month, (SELECT waiting FROM peak) AS peak_waiting,
    month AS latest_month, count(*) AS providers_reporting,
    count(*) FILTER (pct_within_18wk < 92) AS providers_below_target,
    providers_below_target * 100e0 / providers_reporting AS share_below_target_pct,
    first(provider_code ORDER BY pct_within_18wk DESC, provider_code) AS best_provider, max(pct_within_18wk) AS best_pct,
    first(provider_code ORDER BY pct_within_18wk, provider_code) AS worst_provider, min(pct_within_18wk) AS worst_pct
FROM monthly WHERE month = (SELECT max(month) FROM monthly) GROUP BY month
