-- Each card's purchase statistics once its whole history has arrived.
SELECT card_id, count(*) AS card_id_size, coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    min(purchase_amount) AS purchase_amount_min, max(purchase_amount) AS purchase_amount_max,
    avg(purchase_amount) AS purchase_amount_mean, var_samp(purchase_amount) AS purchase_amount_var,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum, max(installments) AS installments_max,
    avg(authorized_flag) AS authorized_flag_mean, avg(month_diff) AS month_diff_mean,
    min(purchase_date) AS purchase_date_min, max(purchase_date) AS purchase_date_max,
    card_id_size * purchase_amount_sum / nullif(month_diff_mean, 0) AS clv
FROM {{txn_row_features}}
WHERE source = 'hist'
GROUP BY card_id
