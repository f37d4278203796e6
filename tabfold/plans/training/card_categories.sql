-- The distinct categories of each listed card: its codes, and the merchants and trades of each period.
WITH cards AS (FROM {{all_cards}}), purchases AS (
    SELECT *, CASE source WHEN 'hist' THEN 3 ELSE 5 END AS field
    FROM {{cleaned_purchases}} SEMI JOIN cards USING (card_id)
)
SELECT card_id, field, whole::VARCHAR AS value, whole
FROM (
    SELECT card_id, unnest([0, 1, 2]) AS field, unnest([feature_1, feature_2, feature_3]) AS whole FROM cards
    UNION
    SELECT card_id, field + 1, merchant_category_id FROM purchases
)
UNION
SELECT card_id, field, merchant_id, NULL FROM purchases
