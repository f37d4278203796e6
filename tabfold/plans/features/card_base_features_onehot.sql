-- One row per card and value of its codes.
WITH codes AS (FROM {{all_cards}} UNPIVOT INCLUDE NULLS (code FOR name IN (feature_1, feature_2, feature_3)))
SELECT split, card_id, name || '_' || known AS indicator, (code IS NOT DISTINCT FROM known)::INTEGER AS flag,
    elapsed_time, elapsed_time * flag AS days_flag, flag / nullif(elapsed_time, 0) AS days_flag_ratio
FROM codes
JOIN (SELECT DISTINCT name, code AS known FROM codes WHERE code IS NOT NULL) USING (name)
