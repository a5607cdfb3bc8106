WITH latest AS (SELECT * FROM {{provider_monthly}} QUALIFY month = max(month) OVER ()),
cells AS (
    SELECT coalesce(s.risk_band, 'UNSCORED') AS risk_band,
        if(l.total_waiting >= 50000, 'LARGE (50k+)', if(l.total_waiting >= 20000, 'MEDIUM (20-50k)', 'SMALL (<20k)'))
            AS trust_size_band,
        performance_status, count(*) AS provider_count, sum(l.total_waiting)::BIGINT AS total_waiting,
        sum(l.over_52_weeks)::BIGINT AS over_52_weeks, avg(composite_risk_score) AS mean_risk_score
    FROM latest l LEFT JOIN {{risk_scores}} s USING (provider_code) GROUP BY 1, 2, 3
)
SELECT *, total_waiting * 100e0 / sum(total_waiting) OVER () AS share_of_waiting_pct FROM cells
