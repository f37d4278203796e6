-- Each card's ties to its merchants after every delivery of purchases.
WITH pairs AS (
    SELECT upto, card_id, count(*) AS visits, sum(purchase_amount) AS spend,
        (epoch_us(max(purchase_date)) - epoch_us(min(purchase_date))) // 86400000000 AS tie_days
    FROM {{cleaned_purchases}} p
    JOIN {{purchase_deliveries}} d ON p.source = d.source AND p.month_lag IS NOT DISTINCT FROM d.month_lag
    JOIN range(4) AS states(upto) ON d.delivery <= upto
    GROUP BY upto, card_id, merchant_id
)
SELECT upto::INTEGER AS delivery, card_id, count(*) AS merchants, count(*) FILTER (visits > 1) AS repeat_merchants,
    sum(visits)::BIGINT AS purchases, coalesce(sum(spend), 0) AS amount,
    max(visits) / sum(visits) AS top_merchant_share, max(tie_days) AS longest_tie_days
FROM pairs
GROUP BY upto, card_id
