WITH errors AS (SELECT *, if(abs(y - yhat) <= 1e-9, 0, y - yhat) AS e FROM {{forecast_pairs}})
SELECT provider_code, metric, count(*) AS n_pairs,
    round_even(round(avg(abs(e / nullif(y, 0))) * 100 * 1e6) / 1e4, 0) / 100 AS mape,
    floor(round(sqrt(avg(e * e)), 6))::BIGINT AS rmse, floor(round(avg(abs(e)), 6))::BIGINT AS mae,
    sqrt(avg(e * e)) AS rmse_exact, avg(abs(e)) AS mae_exact
FROM errors GROUP BY provider_code, metric
