-- The statistics per period, card and merchant, one row each and numbered from 1.
SELECT source, card_id, merchant_id, generate_subscripts(figures, 1) AS place, unnest(figures) AS x
FROM (
    SELECT source, card_id, merchant_id,
           list_value(*COLUMNS(* EXCLUDE (source, card_id, merchant_id)))::DOUBLE[] AS figures
    FROM {{pair_statistics}}
)
