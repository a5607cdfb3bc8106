SELECT row_id, coalesce(total_number, 0) AS total_waiting, coalesce(over_18_number, 0) AS over_18_weeks,
    coalesce(over_52_number, 0) AS over_52_weeks
FROM {{typed_lines}}
