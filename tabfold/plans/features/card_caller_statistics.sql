-- Each card's standard statistics, its commonest amount, the entropy of its merchants and its longest pause.
WITH counted AS (
    SELECT *,
        count(purchase_amount) OVER (PARTITION BY source, card_id, purchase_amount) AS same_amount,
        count(*) OVER (PARTITION BY source, card_id, merchant_id)
            / count(*) OVER (PARTITION BY source, card_id) AS share,
        purchase_date::DATE - lag(purchase_date::DATE) OVER (PARTITION BY source, card_id ORDER BY purchase_date) AS gap
    FROM {{cleaned_purchases}}
)
SELECT source, card_id, count(*) AS card_id_size,
    avg(purchase_amount) AS purchase_amount_mean, var_samp(purchase_amount) AS purchase_amount_var,
    first(purchase_amount ORDER BY same_amount DESC, purchase_amount) AS purchase_amount_mode,
    avg(-ln(share)) AS merchant_id_entropy, nullif(max(gap), 0) AS purchase_date_longest_gap
FROM counted
GROUP BY source, card_id
