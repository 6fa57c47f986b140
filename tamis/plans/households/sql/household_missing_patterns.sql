WITH gaps AS (
    SELECT [name FOR name IN json_keys(to_json(h)) IF (to_json(h) ->> name) IS NULL] AS names
    FROM household_clean AS h
)
SELECT
    coalesce(array_to_string(names, ','), '') AS pattern,
    len(names)::INT AS n_missing_columns,
    count(*) AS n_households,
    100 * count(*) / sum(count(*)) OVER () AS pct_households
FROM gaps
GROUP BY names
