WITH cells AS (
    SELECT *, unnest([total_waiting, over_18_weeks, over_52_weeks]) AS written,
        unnest([total_number, over_18_number, over_52_number]) AS number
    FROM {{typed_lines}}
)
SELECT provider_code, count(DISTINCT row_id) AS row_count, count(*) FILTER (written IS NULL) AS missing_cells,
    count(*) FILTER (contains(written, '*')) AS suppressed_cells,
    count(written) - count(number) AS unreadable_cells, count(*) FILTER (number < 0) AS negative_cells,
    count(DISTINCT row_id) FILTER (coalesce(over_18_number, 0) > coalesce(total_number, 0)) AS over_18_above_total,
    count(DISTINCT row_id) FILTER (coalesce(over_52_number, 0) > coalesce(over_18_number, 0)) AS over_52_above_18
FROM cells GROUP BY provider_code
