-- Each code as its outlier rate among the train cards of other folds.
WITH cards AS (
    SELECT *, CASE WHEN split = 'train' THEN ('0x' || md5('42:' || card_id)[:8])::BIGINT % 5 END AS fold
    FROM {{all_cards}}
)
SELECT split, card_id, fold,
    (SELECT avg(outliers) FROM cards o WHERE o.feature_1 = c.feature_1 AND o.fold IS DISTINCT FROM c.fold)
        AS feature_1_rate,
    (SELECT avg(outliers) FROM cards o WHERE o.feature_2 = c.feature_2 AND o.fold IS DISTINCT FROM c.fold)
        AS feature_2_rate,
    (SELECT avg(outliers) FROM cards o WHERE o.feature_3 = c.feature_3 AND o.fold IS DISTINCT FROM c.fold)
        AS feature_3_rate
FROM cards c
