-- Each card and merchant with both periods' totals, their shares of the card's purchases, and the card's label.
WITH pairs AS (
    SELECT source, card_id, merchant_id, count(*) AS visits, coalesce(sum(purchase_amount), 0) AS spend,
        count(*) / sum(count(*)) OVER (PARTITION BY source, card_id) AS share
    FROM {{cleaned_purchases}}
    GROUP BY source, card_id, merchant_id
), periods AS (
    SELECT card_id, merchant_id, h.visits AS hist_visits, h.spend AS hist_spend, h.share AS hist_share,
        n.visits AS new_visits, n.spend AS new_spend, n.share AS new_share
    FROM (FROM pairs WHERE source = 'hist') h FULL JOIN (FROM pairs WHERE source = 'new') n USING (card_id, merchant_id)
)
SELECT card_id, merchant_id, split, target, periods.* EXCLUDE (card_id, merchant_id)
FROM periods LEFT JOIN {{all_cards}} USING (card_id)
