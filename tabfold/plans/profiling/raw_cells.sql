-- Every value of the three raw tables as a row. "present" spells a value that is not missing.
WITH texts AS (
    SELECT 'hist_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hist_transactions) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'merchants', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM merchants) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'wide_train', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM wide_train) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
),
kinds AS (
    SELECT 'hist_transactions' AS table_name, column_name, lower(column_type) AS kind FROM (DESCRIBE hist_transactions)
    UNION ALL SELECT 'merchants', column_name, lower(column_type) FROM (DESCRIBE merchants)
    UNION ALL SELECT 'wide_train', column_name, lower(column_type) FROM (DESCRIBE wide_train)
)
SELECT table_name, column_name, kind,
    CASE WHEN kind IN ('bigint', 'double') THEN try_cast(text AS DOUBLE) END AS number,
    CASE WHEN number = 0 THEN 0 WHEN isfinite(number) THEN number END AS x,
    CASE WHEN kind = 'double' THEN x::VARCHAR ELSE text END AS present
FROM texts JOIN kinds USING (table_name, column_name)
