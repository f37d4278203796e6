-- The number and share of each card's purchases per value of the text categories.
WITH cells AS (
    SELECT card_id, name, coalesce(text, 'nan') AS text
    FROM hist_transactions UNPIVOT INCLUDE NULLS (text FOR name IN (authorized_flag, category_1, category_3))
)
SELECT card_id, name || '_' || known AS indicator, count(*) FILTER (text = known) AS purchases,
    purchases / count(*) AS share
FROM cells
JOIN (SELECT name, text AS known FROM cells UNION SELECT name, 'nan' FROM cells) USING (name)
GROUP BY card_id, name, known
