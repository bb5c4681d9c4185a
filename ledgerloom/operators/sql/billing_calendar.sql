-- Month bounds, previous cutoff and the first calendar violation per billing period.
WITH cal AS (
  SELECT period, closed_at AS cutoff,
         CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(period || '-01' AS DATE) END AS start,
         lag(period) OVER (ORDER BY period) AS prev_period,
         lag(closed_at) OVER (ORDER BY period) AS prev_cutoff
  FROM billing_periods
)
SELECT period, start, CAST(start + INTERVAL 1 MONTH AS DATE) AS "end", cutoff, prev_cutoff,
       CASE WHEN start IS NULL THEN 'malformed'
            WHEN prev_period IS NOT NULL AND prev_period <> strftime(start - INTERVAL 1 MONTH, '%Y-%m') THEN 'gap'
            WHEN cutoff < CAST(start + INTERVAL 1 MONTH AS TIMESTAMPTZ) THEN 'early_cutoff'
            WHEN prev_cutoff IS NOT NULL AND cutoff <= prev_cutoff THEN 'cutoff_not_rising' END AS violation
FROM cal
ORDER BY period
