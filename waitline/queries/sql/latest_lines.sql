SELECT * FROM {{kept_lines}} QUALIFY period_date = max(period_date) OVER ()
