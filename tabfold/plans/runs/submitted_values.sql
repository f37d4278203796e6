-- Each run's submitted value per card, once.
SELECT DISTINCT datapath, card_id, CASE WHEN isfinite(target) THEN target END AS value FROM run_submissions
