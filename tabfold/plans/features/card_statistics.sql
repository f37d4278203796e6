-- Per period and card: every statistic of every purchase column as s[column][statistic], and what follows from them.
WITH purchases AS {{described_purchases}},
cells AS (
    FROM (
        SELECT source, card_id, epoch_us(purchase_date) / 1e6 AS purchase_date,
               COLUMNS(* EXCLUDE (source, card_id, merchant_id, purchase_date, subsector_id, merchant_category_id))::DOUBLE
        FROM purchases
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (source, card_id))))
),
per_column AS (
    SELECT source, card_id, name, MAP {
        'nunique': count(DISTINCT x), 'sum': coalesce(sum(x), 0), 'mean': avg(x), 'min': min(x), 'max': max(x),
        'var': var_samp(x),
        'skew': CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
                     ELSE count(x) * sqrt(count(x) - 1) / (count(x) - 2) * sum(d ** 3) / sum(d * d) ** 1.5 END
    } AS figures
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY source, card_id, name) AS d FROM cells)
    GROUP BY source, card_id, name
),
across_merchants AS (
    SELECT source, card_id, list(mean ORDER BY place) AS merchant_card_mean, list(std ORDER BY place) AS merchant_card_std
    FROM (
        SELECT source, card_id, place, avg(x) AS mean, stddev_samp(x) AS std
        FROM {{pair_values}} WHERE place <= 23 GROUP BY ALL
    )
    GROUP BY ALL
),
overall AS (
    SELECT source, card_id, count(*) AS size, count(DISTINCT merchant_id) AS merchants,
        count(DISTINCT subsector_id) AS subsectors, count(DISTINCT merchant_category_id) AS merchant_categories,
        min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
        size * coalesce(sum(purchase_amount), 0) / nullif(avg(month_diff), 0) AS clv,
        floor((epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400e6) AS span,
        [span, span / size, floor((epoch_us(TIMESTAMP '2019-01-26') - epoch_us(last_purchase)) / 86400e6),
         floor((epoch_us(TIMESTAMP '2019-01-26') - epoch_us(first_purchase)) / 86400e6)] AS recency
    FROM purchases
    GROUP BY source, card_id
)
SELECT *
FROM (SELECT source, card_id, map_from_entries(list((name, figures))) AS s FROM per_column GROUP BY ALL)
JOIN across_merchants USING (source, card_id)
JOIN overall USING (source, card_id)
