-- The point predictions of the usable scenario models, without their intervals.
WITH usable AS (
    SELECT * FROM scenario_models
    WHERE history_end > history_start AND len(yearly_weights) = 20 AND len(winter_weights) = 6
        AND len([c FOR c IN changepoints IF c.change_date IS NOT NULL AND isfinite(c.delta)]) = len(changepoints)
        AND len([x FOR x IN yearly_weights || winter_weights || [y_scale, intercept, slope, sigma] IF isfinite(x)]) = 30
), calendar AS (
    SELECT *, unnest([(date_trunc('month', history_end) + to_months(n::INT))::DATE FOR n IN range(1, 7)]) AS ds FROM usable
), waves AS (
    SELECT *, history_end - history_start AS span, flatten([
        [sin(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25), cos(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25)]
        FOR n IN range(1, 11)
    ]) AS terms
    FROM calendar
), parts AS (
    SELECT model_id, ds,
        y_scale * (intercept + slope * (ds - history_start) / span
            + coalesce(list_sum([c.delta * greatest(ds - c.change_date, 0) / span FOR c IN changepoints]), 0)) AS trend,
        list_sum([yearly_weights[i] * terms[i] FOR i IN range(1, 21)]) AS yearly,
        if(month(ds) BETWEEN 4 AND 9, 0, list_sum([winter_weights[i] * terms[i] FOR i IN range(1, 7)])) AS winter_pressure
    FROM waves
)
SELECT *, trend * (1 + yearly + winter_pressure) AS yhat FROM parts
