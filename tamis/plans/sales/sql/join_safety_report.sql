WITH left_keys AS (
    SELECT 'regions_ref' AS right_table, region AS a, '' AS b, count(*) AS l
    FROM till_export_clean GROUP BY region
    UNION ALL
    SELECT 'stocks', boutique, produit, count(*) FROM till_export_clean GROUP BY boutique, produit
),
right_keys AS (
    SELECT 'regions_ref' AS right_table, region AS a, '' AS b, count(*) AS r
    FROM regions_ref GROUP BY region
    UNION ALL
    SELECT 'stocks', boutique, produit, count(*) FROM stocks GROUP BY boutique, produit
),
matched AS (SELECT * FROM left_keys FULL JOIN right_keys USING (right_table, a, b))
SELECT
    right_table,
    coalesce(sum(l), 0)::BIGINT AS left_rows,
    coalesce(sum(r), 0)::BIGINT AS right_rows,
    count(a) FILTER (l > 1) AS left_repeated_keys,
    count(a) FILTER (r > 1) AS right_repeated_keys,
    if(left_repeated_keys > 0, 'many', 'one') || '_to_'
        || if(right_repeated_keys > 0, 'many', 'one') AS relation,
    coalesce(sum(l) FILTER (r IS NULL), 0)::BIGINT AS left_orphans,
    coalesce(sum(r) FILTER (l IS NULL), 0)::BIGINT AS right_orphans,
    coalesce(sum(l * r), 0)::BIGINT AS inner_rows,
    inner_rows + left_orphans AS left_join_rows,
    inner_rows + right_orphans AS right_join_rows,
    inner_rows + left_orphans + right_orphans AS full_join_rows
FROM (VALUES ('regions_ref'), ('stocks')) AS sides (right_table)
LEFT JOIN matched USING (right_table)
GROUP BY right_table
