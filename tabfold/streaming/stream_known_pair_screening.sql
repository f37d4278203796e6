-- Every new purchase beside what the history knows of its card and merchant.
WITH purchases AS (FROM {{cleaned_purchases}}), pairs AS (
    SELECT card_id, merchant_id, count(*) AS visits, max(purchase_date) AS hist_last_date
    FROM purchases
    WHERE source = 'hist'
    GROUP BY card_id, merchant_id
)
SELECT card_id, merchant_id, purchase_date,
    CASE WHEN visits > 0 THEN 'known_pair'
         WHEN card_id IN (SELECT card_id FROM pairs) THEN 'new_merchant'
         ELSE 'new_card' END AS status,
    coalesce(visits, 0) AS hist_visits, hist_last_date
FROM purchases LEFT JOIN pairs USING (card_id, merchant_id)
WHERE source = 'new'
