-- The default specification, per period and raw merchant id.
SELECT source, merchant_id, count(*) AS card_id_size, count(DISTINCT card_id) AS card_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    CASE WHEN count(d) > 2 AND min(d) = max(d) THEN 0 ELSE skewness(d) END AS purchase_amount_skew,
    max(purchase_amount) - min(purchase_amount) AS purchase_amount_span,
    avg(installments) AS installments_mean,
    max(installments) AS installments_max,
    first(installments ORDER BY alike DESC, installments) AS installments_mode,
    avg(weekend) AS weekend_mean
FROM (
    SELECT *, purchase_amount - avg(purchase_amount) OVER (PARTITION BY source, merchant_id) AS d,
        count(installments) OVER (PARTITION BY source, merchant_id, installments) AS alike
    FROM (
        SELECT source, merchant_id, card_id,
            CASE WHEN isfinite(purchase_amount) THEN least(purchase_amount, 0.8) END AS purchase_amount,
            CASE WHEN installments NOT IN (-1, 999) THEN installments END AS installments,
            (isodow(purchase_date) >= 6)::INTEGER AS weekend
        FROM {{all_purchases}}
    )
)
GROUP BY source, merchant_id
