-- How well the bins of each wide column tell train from test, out of fold.
WITH binned AS (
    SELECT name, fold, split, CASE WHEN x IS NULL THEN -1 ELSE
        20 * (rank() OVER (PARTITION BY name ORDER BY x NULLS LAST) - 1) // count(x) OVER (PARTITION BY name) END AS bin
    FROM {{wide_cells}}
),
counts AS (
    SELECT name, fold, bin, count(*) FILTER (split = 'train') AS p, count(*) FILTER (split = 'test') AS n
    FROM binned GROUP BY ALL
),
scored AS (
    SELECT *, coalesce((sum(p) OVER alike - p) / nullif(sum(p + n) OVER alike - p - n, 0), 0.5) AS score
    FROM counts
    WINDOW alike AS (PARTITION BY name, bin)
),
folds AS (
    SELECT name, sum(a.p * b.n * (1 + sign(a.score - b.score)) / 2) / nullif(sum(a.p * b.n), 0) AS auc
    FROM scored a JOIN scored b USING (name, fold)
    GROUP BY name, fold
)
SELECT name AS feature, avg(auc) AS roc_auc, count(auc) AS folds_scored FROM folds GROUP BY name
