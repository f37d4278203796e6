-- Train and test standardised together.
WITH cells AS {{wide_cells}},
usable AS (
    SELECT name
    FROM (SELECT name FROM cells GROUP BY name, split HAVING count(DISTINCT x) + (count(x) < count(*))::INTEGER > 1)
    GROUP BY name HAVING count(*) = 2
),
figures AS (
    SELECT name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) = max(x) AS flat
    FROM cells SEMI JOIN usable USING (name) GROUP BY name
)
FROM (
    SELECT split, id_code, target, name, CASE WHEN flat THEN x - x ELSE (x - mean) / deviation END AS y
    FROM cells LEFT JOIN figures USING (name)
)
PIVOT (any_value(y) FOR name IN (
    var_0, var_1, var_2, var_3, var_4, var_5, var_6, var_7, var_8, var_9, var_10, var_11, var_12, var_13, var_14,
    var_15, var_16, var_17, var_18, var_19, var_20, var_21, var_22, var_23, var_24, var_25, var_26, var_27, var_28,
    var_29, var_30, var_31
))
