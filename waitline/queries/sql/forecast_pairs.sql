SELECT f.*, y FROM planner_forecasts f JOIN {{monthly_series}} USING (provider_code, metric, ds)
WHERE level = 'provider' AND isfinite(yhat)
