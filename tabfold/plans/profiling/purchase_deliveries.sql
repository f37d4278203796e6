-- The delivery that brings the purchases of each period and month.
SELECT DISTINCT source, month_lag,
    CASE WHEN source = 'new' THEN 3 WHEN month_lag <= -2 THEN 0 WHEN month_lag = -1 THEN 1 ELSE 2 END AS delivery
FROM {{all_purchases}}
