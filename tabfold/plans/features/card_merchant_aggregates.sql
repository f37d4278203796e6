-- Each card's history with each merchant.
SELECT * EXCLUDE (source) FROM {{pair_statistics}} WHERE source = 'hist'
