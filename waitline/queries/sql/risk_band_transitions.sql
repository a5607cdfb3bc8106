WITH states AS (SELECT provider_code, month, coalesce(risk_band, 'UNSCORED') AS band FROM {{risk_history}}),
shifted AS (SELECT provider_code, (month + INTERVAL 1 MONTH)::DATE AS month, band FROM states),
moves AS (
    SELECT month, coalesce(shifted.band, 'ABSENT') AS from_band, coalesce(states.band, 'ABSENT') AS to_band,
        count(*) AS provider_count
    FROM states FULL JOIN shifted USING (provider_code, month) GROUP BY ALL
)
SELECT *, provider_count * 100e0 / sum(provider_count) OVER (PARTITION BY month, from_band) AS share_of_from_pct
FROM moves WHERE month > (SELECT min(month) FROM states) AND month <= (SELECT max(month) FROM states)
