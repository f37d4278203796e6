-- The two-level summary once all purchases have arrived.
SELECT source, card_id, count(*) AS merchant_count, avg(visits) AS visits_mean, max(visits) AS visits_max,
    stddev_samp(visits) AS visits_std, avg(spend) AS spend_mean, stddev_samp(spend) AS spend_std
FROM (
    SELECT source, card_id, count(*) AS visits, coalesce(sum(purchase_amount), 0) AS spend
    FROM {{cleaned_purchases}}
    GROUP BY source, card_id, merchant_id
)
GROUP BY source, card_id
