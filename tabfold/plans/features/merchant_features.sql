-- The merchant list as numbers.
SELECT * EXCLUDE (sales_band, purchases_band) FROM {{described_merchants}}
