-- The five losses of the outlier probabilities.
WITH cards AS (
    SELECT positive, positive::INTEGER AS y, greatest(least(p, 0.999999), 0.000001) AS q,
        count(*) OVER () / count(*) OVER (PARTITION BY positive) AS w
    FROM {{rated_cards}}
)
SELECT unnest(['mse', 'mae', 'hinge', 'bce', 'weighted_bce']) AS loss_name, count(*) AS cards, unnest([
    avg((q - y) ** 2),
    avg(abs(q - y)),
    avg(CASE WHEN positive THEN ln(q / (1 - q)) ELSE greatest(0, 1 - ln(q / (1 - q))) END),
    avg(-y * ln(q) - (1 - y) * ln(1 - q)),
    avg(-w * (y * ln(q + 1e-12) + (1 - y) * ln(1 - q + 1e-12)))
]) AS loss
FROM cards
