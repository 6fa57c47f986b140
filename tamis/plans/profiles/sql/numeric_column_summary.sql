WITH numbers AS (SELECT *, try_cast(value AS DOUBLE) AS x FROM raw_cells WHERE isfinite(x))
SELECT
    table_name,
    column_name,
    count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS sd,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1,
    median(x) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM raw_columns LEFT JOIN numbers USING (table_name, column_name)
WHERE column_type IN ('INTEGER', 'DOUBLE')
GROUP BY table_name, column_name
