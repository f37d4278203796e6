-- Which wide columns are constant, and which a model may use.
WITH flags AS (
    SELECT name, split, count(DISTINCT coalesce(raw, 'nan'::DOUBLE)) <= 1 AS constant FROM {{wide_cells}} GROUP BY ALL
    UNION ALL SELECT 'id_code', 'train', count(*) <= 1 FROM wide_train
    UNION ALL SELECT 'id_code', 'test', count(*) <= 1 FROM wide_test
    UNION ALL SELECT 'target', 'train', count(DISTINCT target) <= 1 FROM wide_train
)
SELECT name AS column_name, name IN ('id_code', 'target') AS excluded,
    any_value(constant) FILTER (split = 'train') AS constant_in_train,
    any_value(constant) FILTER (split = 'test') AS constant_in_test,
    NOT (excluded OR constant_in_train) AS usable_for_trees,
    usable_for_trees AND NOT constant_in_test AS usable_for_nets
FROM flags
GROUP BY name
