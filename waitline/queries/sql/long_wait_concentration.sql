SELECT month, provider_code, over_52_weeks, row_number() OVER w AS priority,
    sum(over_52_weeks) OVER w::BIGINT AS cumulative_over_52,
    cumulative_over_52 * 100e0 / sum(over_52_weeks) OVER m AS cumulative_share_pct,
    (cumulative_over_52 - over_52_weeks) * 100 < 80 * sum(over_52_weeks) OVER m AS in_first_80pct
FROM {{provider_monthly}} WHERE over_52_weeks > 0
WINDOW m AS (PARTITION BY month), w AS (PARTITION BY month ORDER BY over_52_weeks DESC, provider_code)
