-- Every purchase with its row features.
SELECT * EXCLUDE (purchase_category_2_mean, purchase_category_3_mean, purchase_authorized_flag_mean)
FROM {{described_purchases}}
