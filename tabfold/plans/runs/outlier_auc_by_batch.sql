-- The AUC of the outlier probabilities per batch of 1,024 cards.
WITH cards AS (SELECT *, (row_number() OVER (ORDER BY card_id) - 1) // 1024 AS batch FROM {{rated_cards}})
SELECT *, avg(auc) OVER () AS mean_auc
FROM (
    SELECT batch, min(card_id) AS first_card_id, count(*) AS cards, count(*) FILTER (positive) AS positives
    FROM cards GROUP BY batch
)
LEFT JOIN (
    SELECT batch, avg((1 + sign(a.p - b.p)) / 2) AS auc
    FROM cards a JOIN cards b USING (batch) WHERE a.positive AND NOT b.positive GROUP BY batch
) USING (batch)
