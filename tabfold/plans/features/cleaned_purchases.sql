-- The purchases with impossible numbers blanked, the amount capped and the categories filled.
SELECT * REPLACE (
    coalesce(merchant_id, 'M_ID_00a6ca8a8a') AS merchant_id,
    CASE WHEN isfinite(purchase_amount) THEN least(purchase_amount, 0.8) END AS purchase_amount,
    CASE WHEN installments NOT IN (-1, 999) THEN installments END AS installments,
    CASE WHEN isfinite(category_2) THEN category_2 ELSE 1 END AS category_2,
    coalesce(category_3, 'A') AS category_3
)
FROM {{all_purchases}}
