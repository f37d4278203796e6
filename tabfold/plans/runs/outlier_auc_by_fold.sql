-- The AUC of the outlier probabilities, by comparing every outlier with every other card.
WITH cards AS {{rated_cards}},
duels AS (
    SELECT a.fold, a.fold = b.fold AS same_fold, (1 + sign(a.p - b.p)) / 2 AS won
    FROM cards a JOIN cards b ON a.positive > b.positive
)
SELECT fold, positives, negatives, auc, avg(auc) OVER () AS mean_auc, (SELECT avg(won) FROM duels) AS pooled_auc
FROM (
    SELECT fold, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives
    FROM cards GROUP BY fold
)
LEFT JOIN (SELECT fold, avg(won) AS auc FROM duels WHERE same_fold GROUP BY fold) USING (fold)
