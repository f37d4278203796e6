-- Every past purchase with the statistics of the amounts in its categories.
SELECT card_id, purchase_date, purchase_amount, category_2, category_3, authorized_flag,
    avg(purchase_amount) OVER region AS purchase_category_2_mean,
    min(purchase_amount) OVER region AS purchase_category_2_min,
    max(purchase_amount) OVER region AS purchase_category_2_max,
    coalesce(sum(purchase_amount) OVER region, 0) AS purchase_category_2_sum,
    avg(purchase_amount) OVER payment AS purchase_category_3_mean,
    min(purchase_amount) OVER payment AS purchase_category_3_min,
    max(purchase_amount) OVER payment AS purchase_category_3_max,
    coalesce(sum(purchase_amount) OVER payment, 0) AS purchase_category_3_sum,
    avg(purchase_amount) OVER approval AS purchase_authorized_flag_mean,
    min(purchase_amount) OVER approval AS purchase_authorized_flag_min,
    max(purchase_amount) OVER approval AS purchase_authorized_flag_max,
    coalesce(sum(purchase_amount) OVER approval, 0) AS purchase_authorized_flag_sum
FROM {{cleaned_purchases}}
WHERE source = 'hist'
WINDOW region AS (PARTITION BY category_2), payment AS (PARTITION BY category_3),
    approval AS (PARTITION BY authorized_flag)
