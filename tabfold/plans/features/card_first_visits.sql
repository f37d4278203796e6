-- Each card's new purchases at merchants that its history lacks.
WITH purchases AS (FROM {{cleaned_purchases}}), pairs AS (
    SELECT card_id, count(*) AS visits, coalesce(sum(purchase_amount), 0) AS spend
    FROM (FROM purchases WHERE source = 'new') n
    ANTI JOIN (FROM purchases WHERE source = 'hist') h USING (card_id, merchant_id)
    GROUP BY card_id, merchant_id
)
SELECT card_id, count(*) AS merchants_tried, count(*) FILTER (visits > 1) AS merchants_returned_to,
    sum(visits)::BIGINT AS purchases, sum(spend) AS amount
FROM pairs
GROUP BY card_id
