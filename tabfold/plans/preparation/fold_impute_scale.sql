-- Every fold's fitting and held-out rows and the test rows, each set filled and standardised on its own.
WITH members AS (
    SELECT *, CASE WHEN round_no = -1 THEN 'test' WHEN round_no = fold THEN 'valid' ELSE 'fit' END AS role
    FROM (SELECT *, unnest(CASE WHEN split = 'train' THEN range(5) ELSE [-1] END) AS round_no FROM {{wide_cells}})
),
filled AS (
    SELECT round_no, role, id_code, name, coalesce(x, median(x) OVER (PARTITION BY round_no, role, name)) AS x
    FROM members
)
FROM (
    SELECT round_no, role, id_code, name,
        CASE WHEN min(x) OVER own < max(x) OVER own THEN (x - avg(x) OVER own) / stddev_pop(x) OVER own ELSE 0 END AS y
    FROM filled
    WINDOW own AS (PARTITION BY round_no, role, name)
)
PIVOT (any_value(y) FOR name IN (
    var_0, var_1, var_2, var_3, var_4, var_5, var_6, var_7, var_8, var_9, var_10, var_11, var_12, var_13, var_14,
    var_15, var_16, var_17, var_18, var_19, var_20, var_21, var_22, var_23, var_24, var_25, var_26, var_27, var_28,
    var_29, var_30, var_31
))
