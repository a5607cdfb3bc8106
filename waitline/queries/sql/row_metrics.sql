SELECT row_id, total_waiting - over_18_weeks AS within_18_weeks,
    if(total_waiting > 0, round_even(within_18_weeks / total_waiting * 100 * 100, 0) / 100, NULL) AS pct_within_18wk,
    if(total_waiting > 0, round_even(over_52_weeks / total_waiting * 100 * 100, 0) / 100, NULL) AS pct_over_52wk,
    coalesce(pct_within_18wk >= 92, false) AS meets_92_standard
FROM {{clean_counts}}
