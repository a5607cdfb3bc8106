-- Scores the rows of a relation named figures, ranking within each month.
WITH floored AS (SELECT *, if(growth_pct < 0, 0, growth_pct) AS rise FROM figures),
percentiles AS (
    SELECT *,
        (rank() OVER a + count(*) OVER a) / 2 / count(total_waiting) OVER m AS backlog_percentile,
        (rank() OVER b + count(*) OVER b) / 2 / count(over_52_weeks) OVER m AS long_wait_percentile,
        if(rise IS NULL, NULL, (rank() OVER c + count(*) OVER c) / 2 / count(rise) OVER m) AS growth_percentile
    FROM floored
    WINDOW m AS (PARTITION BY month), a AS (PARTITION BY month ORDER BY total_waiting),
        b AS (PARTITION BY month ORDER BY over_52_weeks), c AS (PARTITION BY month ORDER BY rise NULLS LAST)
), parts AS (
    SELECT *, least(greatest((92 - pct_within_18wk) / 92 * 40, 0), 40) AS score_rtt,
        round_even(backlog_percentile * 30 * 100, 0) / 100 AS score_backlog,
        round_even(long_wait_percentile * 20 * 100, 0) / 100 AS score_52wk,
        round_even(growth_percentile * 10 * 100, 0) / 100 AS score_growth
    FROM percentiles
)
SELECT *, round_even((score_rtt + score_backlog + score_52wk + score_growth) * 100, 0) / 100 AS composite_risk_score,
    CASE WHEN composite_risk_score > 70 THEN 'HIGH' WHEN composite_risk_score > 40 THEN 'MEDIUM'
        WHEN composite_risk_score >= 0 THEN 'LOW' END AS risk_band
FROM parts
