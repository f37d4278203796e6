-- The train cards that have an outlier probability.
SELECT card_id, outlier_proba AS p, target < -30 AS positive, ('0x' || md5('42:' || card_id)[:8])::BIGINT % 5 AS fold
FROM card_train JOIN outlier_scores USING (card_id)
WHERE outlier_proba IS NOT NULL
