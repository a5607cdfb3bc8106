SELECT * FROM {{last_known_values}}
JOIN {{risk_scores}} USING (provider_code)
LEFT JOIN (SELECT provider_code, months_to_92pct, on_track_by_mar_2025 FROM {{recovery_trajectory}}) USING (provider_code)
