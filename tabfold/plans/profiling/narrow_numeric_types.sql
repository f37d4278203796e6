-- The smallest type of every numeric column of the raw tables.
SELECT table_name, column_name, kind AS old_type,
    CASE WHEN kind = 'double' AND NOT bool_or(isinf(number)) AND max(abs(x)) < 3.4028234663852886e38 THEN 'float'
         WHEN kind = 'bigint' AND min(x) > -128 AND max(x) < 127 THEN 'tinyint'
         WHEN kind = 'bigint' AND min(x) > -32768 AND max(x) < 32767 THEN 'smallint'
         WHEN kind = 'bigint' AND min(x) > -2147483648 AND max(x) < 2147483647 THEN 'int'
         ELSE kind END AS new_type,
    min(x) AS min_value, max(x) AS max_value, 8 * count(*) AS bytes_before,
    count(*) * coalesce(MAP {'tinyint': 1, 'smallint': 2, 'int': 4, 'float': 4}[new_type], 8) AS bytes_after
FROM {{raw_cells}}
WHERE kind IN ('bigint', 'double')
GROUP BY table_name, column_name, kind
