-- Every merchant and trade code, numbered by the delivery that first held it, its column and its value.
WITH cells AS (
    SELECT delivery, unnest([0, 1, 2]) AS field,
        unnest([merchant_id, merchant_category_id::VARCHAR, subsector_id::VARCHAR]) AS value,
        unnest([NULL, merchant_category_id, subsector_id]) AS whole
    FROM {{all_purchases}} p
    JOIN {{purchase_deliveries}} d ON p.source = d.source AND p.month_lag IS NOT DISTINCT FROM d.month_lag
)
SELECT row_number() OVER (ORDER BY min(delivery), field, whole NULLS FIRST, value NULLS FIRST) - 1 AS number,
    ['merchant_id', 'merchant_category_id', 'subsector_id'][field + 1] AS column_name, value, min(delivery) AS delivery
FROM cells
GROUP BY field, whole, value
