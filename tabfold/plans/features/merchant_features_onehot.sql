-- The merchant list with indicators for the size bands and the region.
WITH listed AS (SELECT *, trunc(merchant_org_category_2) AS region FROM {{described_merchants}}),
known AS (
    SELECT *, list_sort(list_distinct(list(COLUMNS('^(sales_band|purchases_band|region)$')) OVER ())) AS "all_\1"
    FROM listed
)
SELECT merchant_id,
    [(sales_band IS NOT DISTINCT FROM v)::INTEGER FOR v IN all_sales_band]
        || [(purchases_band IS NOT DISTINCT FROM v)::INTEGER FOR v IN all_purchases_band]
        || [(region IS NOT DISTINCT FROM v)::INTEGER FOR v IN all_region] AS indicators,
    COLUMNS('^merchant_org_(category_[14]|avg_)')
FROM known
