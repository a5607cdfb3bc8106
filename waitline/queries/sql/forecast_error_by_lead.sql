SELECT metric, date_diff('month', issued_on, ds)::INT AS lead_months, count(*) AS n_pairs, avg(yhat - y) AS bias,
    avg(abs(yhat - y)) AS mae, avg(abs((y - yhat) / nullif(y, 0))) * 100 AS mape,
    count(*) FILTER (isfinite(yhat_lower) AND isfinite(yhat_upper)) AS n_intervals,
    avg(if(y BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9, 100, 0))
        FILTER (isfinite(yhat_lower) AND isfinite(yhat_upper)) AS coverage_pct
FROM {{forecast_pairs}} WHERE issued_on IS NOT NULL GROUP BY 1, 2
