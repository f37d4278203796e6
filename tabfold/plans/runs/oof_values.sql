-- Each run's out-of-fold value per card, once.
SELECT DISTINCT datapath, card_id,
    CASE WHEN isfinite(oof_preds) THEN oof_preds
         WHEN isfinite(oof_preds_with_non_outlier) THEN oof_preds_with_non_outlier END AS value
FROM run_oof
