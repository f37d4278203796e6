-- The refreshed card features, computed from all loads at once.
SELECT card_id, count(*) AS card_id_size, count(DISTINCT merchant_id) AS merchant_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum, avg(purchase_amount) AS purchase_amount_mean,
    var_samp(purchase_amount) AS purchase_amount_var,
    CASE WHEN count(d) > 2 AND min(d) = max(d) THEN 0 ELSE skewness(d) END AS purchase_amount_skew,
    min(purchase_date) AS purchase_date_min, max(purchase_date) AS purchase_date_max,
    min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, purchase_amount - avg(purchase_amount) OVER (PARTITION BY card_id) AS d,
        CASE WHEN month_lag <= -2 THEN 0 WHEN month_lag = -1 THEN 1 ELSE 2 END AS load_no
    FROM {{cleaned_purchases}}
    WHERE source = 'hist'
)
GROUP BY card_id
