-- Each run's error once all its predictions have arrived.
SELECT datapath, count(*) AS cards_seen, count(value - target) AS cards_scored,
    sqrt(avg((value - target) ** 2)) AS rmse, avg(abs(value - target)) AS mae
FROM {{oof_values}} LEFT JOIN card_train USING (card_id)
GROUP BY datapath
