WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS copies FROM raw_cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(copies), 0)::BIGINT AS n,
    count(value) AS n_distinct,
    first(value ORDER BY copies DESC, value) AS top,
    coalesce(max(copies), 0) AS top_count
FROM raw_columns LEFT JOIN counted USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
GROUP BY table_name, column_name
