-- Every new purchase with its main row features, once per listing of its merchant.
SELECT card_id, merchant_id, purchase_date, purchase_amount, installments, price, month_diff, duration,
    merchant_org_most_recent_sales_range AS merchant_sales_range,
    merchant_org_avg_sales_lag3ratio AS merchant_sales_ratio
FROM {{txn_row_features}} LEFT JOIN {{merchant_features}} USING (merchant_id)
WHERE source = 'new'
