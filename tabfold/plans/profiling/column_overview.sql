-- The profile of every column of the raw tables.
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (present IS NULL) / count(*) AS missing_rate,
    count(DISTINCT present) + (count(present) < count(*))::INTEGER AS distinct_count, count(present) AS value_count,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM {{raw_cells}}
GROUP BY table_name, column_name
