-- The candidate runs side by side.
WITH oof AS (FROM {{oof_values}} WHERE datapath ^@ 'subm_cv='),
runs AS (SELECT list(DISTINCT datapath ORDER BY datapath) AS names FROM oof),
submitted AS (
    SELECT card_id, map_from_entries(list((datapath, value))) AS by_run, (SELECT names FROM runs) AS names
    FROM {{submitted_values}} GROUP BY card_id
)
SELECT 'train' AS split, card_id, target, list(value ORDER BY datapath) AS preds
FROM oof JOIN card_train USING (card_id)
GROUP BY card_id, target
HAVING count(*) = (SELECT len(names) FROM runs)
UNION ALL
SELECT 'test', card_id, NULL, [by_run[run] FOR run IN names] FROM submitted WHERE map_contains(by_run, names[1])
