-- Each card's approved, declined and category-flagged purchases, summarised separately.
WITH members AS (
    SELECT *, unnest([CASE authorized_flag WHEN 'Y' THEN 'authorize' WHEN 'N' THEN 'no_authorize' END,
                      CASE WHEN category_1 IN ('Y', 'N') THEN 'category_1_' || category_1 END]) AS subset
    FROM {{cleaned_purchases}}
    WHERE source = 'hist'
),
centred AS (
    SELECT *, purchase_amount - avg(purchase_amount) OVER own AS a, installments - avg(installments) OVER own AS i,
        month_lag - avg(month_lag) OVER own AS m
    FROM members
    WHERE subset IS NOT NULL
    WINDOW own AS (PARTITION BY card_id, subset)
)
SELECT card_id, subset, count(*) AS card_id_size,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    avg(purchase_amount) AS purchase_amount_mean,
    var_samp(purchase_amount) AS purchase_amount_var,
    CASE WHEN count(a) > 2 AND min(a) = max(a) THEN 0 ELSE skewness(a) END AS purchase_amount_skew,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    max(installments) AS installments_max,
    avg(installments) AS installments_mean,
    var_samp(installments) AS installments_var,
    CASE WHEN count(i) > 2 AND min(i) = max(i) THEN 0 ELSE skewness(i) END AS installments_skew,
    max(month_lag) AS month_lag_max,
    min(month_lag) AS month_lag_min,
    avg(month_lag) AS month_lag_mean,
    var_samp(month_lag) AS month_lag_var,
    CASE WHEN count(m) > 2 AND min(m) = max(m) THEN 0 ELSE skewness(m) END AS month_lag_skew,
    min(purchase_date) AS purchase_date_min,
    max(purchase_date) AS purchase_date_max
FROM centred
GROUP BY card_id, subset
