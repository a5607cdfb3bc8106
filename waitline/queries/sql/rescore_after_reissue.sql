WITH reloaded AS {{force_reload_months}},
earlier AS (SELECT *, true AS present FROM {{risk_history}}),
later AS (WITH rtt_raw AS (FROM reloaded) SELECT *, true AS present FROM {{risk_history}})
SELECT provider_code, month, if(o.present IS NULL, 'added', if(n.present IS NULL, 'removed', 'changed')) AS change_type,
    o.composite_risk_score AS old_score, n.composite_risk_score AS new_score, o.risk_band AS old_band, n.risk_band AS new_band
FROM earlier o FULL JOIN later n USING (provider_code, month)
WHERE change_type <> 'changed' OR old_score IS DISTINCT FROM new_score
