-- The raw purchases of both periods.
SELECT 'hist' AS source, * FROM hist_transactions
UNION ALL BY NAME
SELECT 'new' AS source, * FROM new_transactions
