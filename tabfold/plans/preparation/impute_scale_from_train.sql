-- Train and test filled and standardised by the figures of train.
WITH cells AS {{wide_cells}},
filled AS (
    SELECT split, id_code, target, name, coalesce(x, middle) AS x
    FROM cells LEFT JOIN (SELECT name, median(x) AS middle FROM cells WHERE split = 'train' GROUP BY name) USING (name)
),
figures AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM filled WHERE split = 'train' GROUP BY name
)
FROM (SELECT split, id_code, target, name, (x - mean) / deviation AS y FROM filled LEFT JOIN figures USING (name))
PIVOT (any_value(y) FOR name IN (
    var_0, var_1, var_2, var_3, var_4, var_5, var_6, var_7, var_8, var_9, var_10, var_11, var_12, var_13, var_14,
    var_15, var_16, var_17, var_18, var_19, var_20, var_21, var_22, var_23, var_24, var_25, var_26, var_27, var_28,
    var_29, var_30, var_31
))
