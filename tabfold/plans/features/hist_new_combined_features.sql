-- Totals and ratios of each card's two periods.
WITH sides AS (
    SELECT source, card_id, count(*) AS size, epoch_us(min(purchase_date)) AS earliest,
        epoch_us(max(purchase_date)) AS latest,
        coalesce(sum(COLUMNS('^(purchase_amount|installments)$')), 0) AS "\1_sum",
        avg(COLUMNS('^(purchase_amount|installments|month_diff|month_lag|category_1|duration|amount_month_ratio)$'))
            AS "\1_mean",
        max(COLUMNS('^(purchase_amount|installments|month_lag|duration|amount_month_ratio)$')) AS "\1_max",
        min(COLUMNS('^(purchase_amount|month_lag|duration|amount_month_ratio)$')) AS "\1_min",
        count(*) * coalesce(sum(purchase_amount), 0) / nullif(avg(month_diff), 0) AS clv
    FROM {{described_purchases}}
    GROUP BY source, card_id
)
SELECT split, card_id,
    floor((h.earliest - epoch_us(first_active_month)) / 86400e6)::BIGINT AS hist_first_buy,
    floor((h.latest - epoch_us(first_active_month)) / 86400e6)::BIGINT AS hist_last_buy,
    floor((n.earliest - epoch_us(first_active_month)) / 86400e6)::BIGINT AS new_first_buy,
    floor((n.latest - epoch_us(first_active_month)) / 86400e6)::BIGINT AS new_last_buy,
    n.size + h.size AS card_id_total,
    n.size + h.size AS card_id_cnt_total,
    n.size / h.size AS card_id_cnt_ratio,
    n.purchase_amount_sum + h.purchase_amount_sum AS purchase_amount_total,
    n.purchase_amount_mean + h.purchase_amount_mean AS purchase_amount_mean,
    n.purchase_amount_max + h.purchase_amount_max AS purchase_amount_max,
    n.purchase_amount_min + h.purchase_amount_min AS purchase_amount_min,
    n.purchase_amount_sum / nullif(h.purchase_amount_sum, 0) AS purchase_amount_ratio,
    (n.installments_sum + h.installments_sum)::BIGINT AS installments_total,
    n.installments_mean + h.installments_mean AS installments_mean,
    n.installments_max + h.installments_max AS installments_max,
    n.installments_sum / nullif(h.installments_sum, 0) AS installments_ratio,
    (n.purchase_amount_sum + h.purchase_amount_sum) / nullif(n.installments_sum + h.installments_sum, 0) AS price_total,
    (n.purchase_amount_mean + h.purchase_amount_mean) / nullif(n.installments_mean + h.installments_mean, 0)
        AS price_mean,
    (n.purchase_amount_max + h.purchase_amount_max) / nullif(n.installments_max + h.installments_max, 0) AS price_max,
    n.month_diff_mean + h.month_diff_mean AS month_diff_mean,
    n.month_diff_mean / nullif(h.month_diff_mean, 0) AS month_diff_ratio,
    n.month_lag_mean + h.month_lag_mean AS month_lag_mean,
    n.month_lag_max + h.month_lag_max AS month_lag_max,
    n.month_lag_min + h.month_lag_min AS month_lag_min,
    n.category_1_mean + h.category_1_mean AS category_1_mean,
    n.duration_mean + h.duration_mean AS duration_mean,
    n.duration_min + h.duration_min AS duration_min,
    n.duration_max + h.duration_max AS duration_max,
    n.amount_month_ratio_mean + h.amount_month_ratio_mean AS amount_month_ratio_mean,
    n.amount_month_ratio_min + h.amount_month_ratio_min AS amount_month_ratio_min,
    n.amount_month_ratio_max + h.amount_month_ratio_max AS amount_month_ratio_max,
    n.clv / nullif(h.clv, 0) AS clv_ratio,
    n.clv * h.clv AS clv_sq,
    n.size IS NULL AS no_new_data
FROM {{all_cards}}
LEFT JOIN (FROM sides WHERE source = 'hist') h USING (card_id)
LEFT JOIN (FROM sides WHERE source = 'new') n USING (card_id)
