-- Every card of any table, with what each table knows of it.
WITH buyers AS (
    SELECT card_id, count(*) FILTER (source = 'hist') AS hist_rows, count(*) FILTER (source = 'new') AS new_rows,
        list_distinct(list(CASE WHEN source = 'hist' THEN merchant_id END)) AS earlier,
        list_distinct(list(CASE WHEN source = 'new' THEN merchant_id END)) AS later
    FROM {{all_purchases}}
    GROUP BY card_id
)
SELECT card_id, split IS NOT DISTINCT FROM 'train' AS in_train, split IS NOT DISTINCT FROM 'test' AS in_test,
    coalesce(hist_rows, 0) AS hist_rows, coalesce(new_rows, 0) AS new_rows, coalesce(new_rows, 0) = 0 AS no_new_data,
    coalesce(len(list_intersect(earlier, later)), 0) AS shared_merchants,
    coalesce(len(later), 0) - shared_merchants AS new_only_merchants
FROM {{all_cards}} FULL JOIN buyers USING (card_id)
