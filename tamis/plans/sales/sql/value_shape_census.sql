SELECT
    column_name,
    regexp_replace(text, '[0-9]', '9', 'g') AS shape,
    count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct_rows
FROM (UNPIVOT ventes ON date_vente, prix_unitaire INTO NAME column_name VALUE text)
GROUP BY column_name, shape
