-- The correlation of every two runs' submissions.
WITH submitted AS (FROM {{submitted_values}} WHERE value IS NOT NULL),
runs AS (SELECT DISTINCT datapath FROM run_submissions),
shared AS (
    SELECT a.datapath AS run_a, b.datapath AS run_b, count(*) AS cards,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
            AS correlation
    FROM submitted a JOIN submitted b USING (card_id)
    GROUP BY run_a, run_b
)
SELECT run_a, run_b, coalesce(cards, 0) AS cards, correlation
FROM (SELECT a.datapath AS run_a, b.datapath AS run_b FROM runs a JOIN runs b ON a.datapath < b.datapath)
LEFT JOIN shared USING (run_a, run_b)
