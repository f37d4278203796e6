-- The train and test cards, with their outlier label and their age in days.
SELECT *, (target < -30)::INTEGER AS outliers,
       floor((epoch_us(TIMESTAMP '2019-01-26') - epoch_us(first_active_month)) / 86400e6)::BIGINT AS elapsed_time
FROM (SELECT 'train' AS split, * FROM card_train UNION ALL BY NAME SELECT 'test' AS split, * FROM card_test)
