-- Every value of the wide tables as a row; x is null unless the value is finite.
SELECT split, id_code, target, (('0x' || md5('42:' || id_code)[:8])::BIGINT % 5)::INTEGER AS fold, name, raw,
    CASE WHEN isfinite(raw) THEN raw END AS x
FROM (SELECT 'train' AS split, * FROM wide_train UNION ALL BY NAME SELECT 'test' AS split, * FROM wide_test)
UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('^var_')))
