-- Every past purchase with the average rank of its amount.
WITH amounts AS (
    SELECT card_id, purchase_date, CASE WHEN isfinite(purchase_amount) THEN purchase_amount END AS purchase_amount
    FROM hist_transactions
), ranked AS (
    SELECT *, CASE WHEN purchase_amount IS NOT NULL THEN
        rank() OVER (ORDER BY purchase_amount NULLS LAST) + (count(*) OVER (PARTITION BY purchase_amount) - 1) / 2
    END AS amount_rank
    FROM amounts
)
SELECT *, (amount_rank - min(amount_rank) OVER ()) / nullif(max(amount_rank) OVER () - min(amount_rank) OVER (), 0)
    AS unit_rank
FROM ranked
