-- The submission patched at the hundred likeliest outliers.
SELECT card_id, outlier_proba, patched, if(patched, best, base) AS target
FROM (
    SELECT *, outlier_proba IS NOT NULL AND row_number() OVER (ORDER BY outlier_proba DESC NULLS LAST, card_id) <= 100
        AS patched
    FROM {{patchable_cards}}
)
