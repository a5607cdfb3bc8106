WITH spans AS (
    SELECT provider_code, min(month) AS first_month, max(month) AS last_month, list(month) AS months
    FROM {{provider_monthly}} GROUP BY provider_code HAVING count(*) > 1
), calendar AS (
    SELECT *, unnest(months || [(last_month + to_months(n::INT))::DATE FOR n IN range(1, 7)]) AS ds FROM spans
), waves AS (
    SELECT *, flatten([
        [sin(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25), cos(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25)]
        FOR n IN range(1, 11)
    ]) AS terms
    FROM calendar
)
SELECT provider_code, ds, ds > last_month AS is_future, month(ds) NOT BETWEEN 4 AND 9 AS is_winter,
    (ds - first_month) / (last_month - first_month) AS t,
    [if(c > first_month AND c < last_month, greatest(ds - c, 0) / (last_month - first_month), 0)
        FOR c IN ['2020-03-01', '2020-07-01', '2021-01-01', '2021-04-01', '2022-01-01']::DATE[]] AS changepoint_terms,
    [if(abs(x) <= 1e-9, 0, x) FOR x IN terms] AS yearly_terms,
    [if(abs(x) <= 1e-9 OR month(ds) BETWEEN 4 AND 9, 0, x) FOR x IN terms[1:6]] AS winter_terms
FROM waves
