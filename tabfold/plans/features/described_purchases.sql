-- The cleaned purchases with their row features and the mean amounts of their categories.
WITH dated AS (
    SELECT *, [
        floor((epoch_us(d::TIMESTAMP) - epoch_us(purchase_date)) / 86400e6)::INTEGER
        FOR d IN ['2017-12-25', '2017-06-04', '2017-08-13', '2017-10-12', '2017-06-12', '2017-11-24', '2018-05-13',
                  '2019-01-26']
    ] AS days_to
    FROM {{cleaned_purchases}}
)
SELECT * EXCLUDE (days_to) REPLACE (
        CASE authorized_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS authorized_flag,
        CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS category_1,
        CASE category_3 WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 END AS category_3
    ),
    month(purchase_date) AS "month",
    day(purchase_date) AS "day",
    hour(purchase_date) AS "hour",
    week(purchase_date) AS weekofyear,
    isodow(purchase_date) - 1 AS weekday,
    (isodow(purchase_date) >= 6)::INTEGER AS weekend,
    greatest(0, least(100, days_to[1])) AS holiday_20171225,
    CASE WHEN source = 'hist' THEN greatest(0, least(100, days_to[2])) END AS holiday_20170604,
    CASE WHEN source = 'hist' THEN greatest(0, least(100, days_to[3])) END AS holiday_20170813,
    greatest(0, least(100, days_to[4])) AS holiday_20171012,
    CASE WHEN source = 'hist' THEN greatest(0, least(100, days_to[5])) END AS holiday_20170612,
    greatest(0, least(100, days_to[6])) AS holiday_20171124,
    greatest(0, least(100, days_to[7])) AS holiday_20180513,
    floor(days_to[8] / 30)::BIGINT + month_lag AS month_diff,
    purchase_amount / nullif(installments, 0) AS price,
    purchase_amount * month_diff AS duration,
    purchase_amount / nullif(month_diff, 0) AS amount_month_ratio,
    purchase_amount / nullif(month_lag - (source = 'hist')::INTEGER, 0) AS amount_month_lag_ratio,
    avg(purchase_amount) OVER (PARTITION BY source, dated.category_2) AS purchase_category_2_mean,
    avg(purchase_amount) OVER (PARTITION BY source, dated.category_3) AS purchase_category_3_mean,
    avg(purchase_amount) OVER (PARTITION BY source, dated.authorized_flag) AS purchase_authorized_flag_mean
FROM dated
