-- Each card's most frequent values.
WITH counted AS (
    SELECT *,
        count(merchant_id) OVER (PARTITION BY card_id, merchant_id) AS m,
        count(subsector_id) OVER (PARTITION BY card_id, subsector_id) AS s,
        count(merchant_category_id) OVER (PARTITION BY card_id, merchant_category_id) AS c,
        count(category_3) OVER (PARTITION BY card_id, category_3) AS p
    FROM hist_transactions
)
SELECT card_id,
    first(merchant_id ORDER BY m DESC, merchant_id) AS merchant_id_mode, max(m) AS merchant_id_mode_count,
    first(subsector_id ORDER BY s DESC, subsector_id) AS subsector_id_mode, max(s) AS subsector_id_mode_count,
    first(merchant_category_id ORDER BY c DESC, merchant_category_id) AS merchant_category_id_mode,
    max(c) AS merchant_category_id_mode_count,
    first(category_3 ORDER BY p DESC, category_3) AS category_3_mode, max(p) AS category_3_mode_count
FROM counted
GROUP BY card_id
