-- The codes as ids of one shared range.
SELECT split, card_id,
    feature_1 - min(feature_1) OVER () AS feature_1_index,
    feature_2 - min(feature_2) OVER () + width_1 AS feature_2_index,
    feature_3 - min(feature_3) OVER () + width_1 + width_2 AS feature_3_index,
    width_1 + width_2 + width_3 AS input_size
FROM (
    SELECT *,
        coalesce(max(feature_1) OVER () - min(feature_1) OVER () + 1, 0) AS width_1,
        coalesce(max(feature_2) OVER () - min(feature_2) OVER () + 1, 0) AS width_2,
        coalesce(max(feature_3) OVER () - min(feature_3) OVER () + 1, 0) AS width_3
    FROM {{all_cards}}
)
